"""Sinks other than the regular warehouse tables: the error log, CSV directories and relational databases."""
