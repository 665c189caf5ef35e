"""Structured Streaming queries and their idempotent sinks."""
