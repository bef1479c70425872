"""Column expressions: JSON decoding, event-time parsing and message encoding."""
