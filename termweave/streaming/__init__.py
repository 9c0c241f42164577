"""Incremental jobs over feed files as they arrive (Structured Streaming)."""
