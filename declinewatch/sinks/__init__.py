"""Destinations of enriched rows and totals: topics, database tables, console, files."""
