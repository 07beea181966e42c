"""Structured Streaming ingestion of feed responses."""
