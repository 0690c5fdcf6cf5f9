"""Dividend ingestion, yields, ex-dividend price recovery and shareholder returns."""
