"""Structured Streaming jobs: continuous ingestion, streaming sinks and running aggregates."""
