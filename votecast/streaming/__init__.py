"""Incremental scoring of a live feed with Structured Streaming."""
