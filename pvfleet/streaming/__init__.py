"""Structured Streaming versions of ingest and the live, minute and day views."""
