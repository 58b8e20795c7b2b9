"""Structured Streaming jobs that consume the file change feed."""
