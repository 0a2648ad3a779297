"""Structured Streaming jobs: trip ingest, running counts, de-duplication, weather upserts."""
