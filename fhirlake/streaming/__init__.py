"""Structured Streaming jobs over arriving bundle lines."""
