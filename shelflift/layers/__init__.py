"""The three daily layers: sales, campaign costs, and both combined per product.

A date range is processed in a single pass keyed by date and produces the same rows as processing each day separately.
"""
