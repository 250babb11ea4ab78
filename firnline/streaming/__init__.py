"""Incremental ingestion jobs built on Structured Streaming."""
