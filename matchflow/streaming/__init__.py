"""Incremental ingest of landed fixture pages with Structured Streaming."""
