"""Models of customer response to discounts, campaigns and marketing spend."""
