"""Warehouse-wide jobs: the nightly run, backfills, incremental refreshes and ad-hoc SQL."""
