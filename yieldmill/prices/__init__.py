"""Daily quotes: ingestion, data quality checks, and per-stock and market-wide metrics."""
