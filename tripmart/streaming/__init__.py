"""Structured Streaming jobs over trip records that arrive as appended files."""
