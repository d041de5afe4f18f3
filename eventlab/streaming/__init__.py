"""Continuous ingestion of landed shard files with Structured Streaming."""
