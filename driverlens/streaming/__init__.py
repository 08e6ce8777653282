"""Incremental ingestion and upserts with Structured Streaming."""
