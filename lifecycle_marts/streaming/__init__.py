"""Structured Streaming jobs: staged ingestion and continuously updated aggregates."""
