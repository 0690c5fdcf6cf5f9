"""Structured Streaming jobs that incrementally update tables as documents and rows arrive."""
