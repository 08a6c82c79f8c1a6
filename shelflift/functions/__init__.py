"""Shared column expressions and business constants. Expressions use only built-in Spark functions."""
