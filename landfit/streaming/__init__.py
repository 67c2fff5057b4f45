"""Structured Streaming jobs that keep landing tables current as lines arrive."""
