"""Structured Streaming versions of the golden-copy jobs."""
