"""Structured Streaming jobs over landed raw rows."""
