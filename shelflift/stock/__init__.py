"""Inventory tracking: the stock ledger of sales and deliveries, and stock shortages during campaigns."""
