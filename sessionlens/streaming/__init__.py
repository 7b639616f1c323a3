"""Structured Streaming jobs over an appended action log."""
