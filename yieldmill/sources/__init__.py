"""Readers for stored tables and raw documents.

Document readers return one row per document. They replace the body with its parsed contents and add `fault`,
which is null for valid documents, so a single parsing pass feeds both the load and its error log.
"""
