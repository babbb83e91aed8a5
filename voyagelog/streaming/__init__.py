"""Structured Streaming jobs over newly arriving archive files."""
