"""Structured Streaming ingestion of landed vendor files."""
