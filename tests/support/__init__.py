"""Test helpers and synthetic test data."""
