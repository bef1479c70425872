"""Structured Streaming jobs over broker records."""
