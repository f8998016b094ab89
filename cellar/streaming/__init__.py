"""Structured Streaming jobs over the log of cell writes (puts)."""
