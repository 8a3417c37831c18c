"""Structured Streaming versions of the ingest, feature and scoring jobs."""
