"""Structured Streaming jobs over arriving positions."""
