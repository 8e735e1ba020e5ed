"""Structured Streaming forms of the ingest jobs and the three rules."""
