"""Structured Streaming jobs: review ingest, running counts and predictions."""
