"""Structured Streaming forms of the incremental analytics."""
