"""Structured Streaming jobs: upserts by key and incremental maintenance of derived tables."""
