"""Structured Streaming jobs over order headers and lines as they arrive."""
