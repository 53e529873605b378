"""Structured Streaming jobs over arriving usage records."""
