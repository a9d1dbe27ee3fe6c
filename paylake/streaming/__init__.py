"""Structured Streaming jobs: feed ingest, stream dedup and windowed stream aggregates."""
