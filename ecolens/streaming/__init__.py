"""Structured Streaming jobs over newly landing archive hours."""
