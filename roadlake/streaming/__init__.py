"""Structured Streaming jobs: ingest, routing and stateful aggregates."""
