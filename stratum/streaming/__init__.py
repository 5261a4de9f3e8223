"""Structured Streaming jobs over raw line files."""
