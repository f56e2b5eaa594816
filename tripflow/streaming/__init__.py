"""Structured Streaming jobs driven by file arrival notices."""
