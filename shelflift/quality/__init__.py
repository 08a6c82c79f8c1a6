"""Data quality checks that show which records the layers and reports would drop, misprice or double-count, and why."""
