"""Structured Streaming jobs over the command log."""
