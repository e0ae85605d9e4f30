"""Structured Streaming versions of the load and discovery jobs."""
