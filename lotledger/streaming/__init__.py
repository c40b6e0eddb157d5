"""Structured Streaming versions of the load and aggregation jobs."""
