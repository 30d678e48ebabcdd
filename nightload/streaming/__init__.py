"""Incremental sales ingestion with Structured Streaming."""
