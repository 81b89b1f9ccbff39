"""Structured Streaming jobs: continuous ingest, counters, state and scoring."""
