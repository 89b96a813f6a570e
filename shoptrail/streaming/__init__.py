"""Structured Streaming jobs: ingestion, recovery and incremental table updates from the topic."""
