"""Structured Streaming jobs: staging, scoring, deduplication and running aggregates."""
