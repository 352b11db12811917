"""Structured Streaming jobs: load-once stage loading, streaming ingest of
responses, and running aggregates over the play stream."""
