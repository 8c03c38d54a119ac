"""Structured Streaming jobs over the complaints topic."""
