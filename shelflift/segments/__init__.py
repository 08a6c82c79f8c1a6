"""Customer segmentation and clustering by campaign response."""
