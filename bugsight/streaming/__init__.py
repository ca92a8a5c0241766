"""Structured Streaming jobs: running totals, upserts and incremental ingest."""
