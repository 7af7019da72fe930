"""Structured Streaming jobs: the ingest and the live monitors."""
