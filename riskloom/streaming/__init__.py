"""Structured Streaming jobs: application ingest, late-aware daily counts and keyed upserts."""
