"""Structured Streaming versions of the row-level cleaning steps."""
