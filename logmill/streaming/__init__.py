"""Structured Streaming versions of the ingest jobs and live aggregates."""
