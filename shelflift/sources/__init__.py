"""Readers and writers for source tables, warehouse tables, CSV files and small state files."""
