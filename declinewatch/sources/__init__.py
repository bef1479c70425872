"""Readers for broker records, customer and rule tables, as batches or streams."""
