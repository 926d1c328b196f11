"""Incremental builds over feed files as they arrive (Structured Streaming)."""
