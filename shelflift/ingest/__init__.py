"""Data ingestion and export: load and export CSV files, and explode array columns into detail rows."""
