"""Incremental ingestion of arriving sales files with Structured Streaming."""
