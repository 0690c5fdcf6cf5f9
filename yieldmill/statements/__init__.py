"""Quarterly financial statements: loads, derived ratios, and data quality checks on both."""
