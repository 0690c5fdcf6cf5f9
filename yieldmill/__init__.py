"""Load and analyse fundamentals, prices and dividends of listed companies with Spark."""

__version__ = "0.1.0"
