"""Structured Streaming jobs: bronze ingest and continuously maintained views."""
