"""Pipelines that orchestrate jobs across multiple domains."""
