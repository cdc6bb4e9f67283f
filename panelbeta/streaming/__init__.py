"""Structured Streaming jobs: panel ingest, corrected-panel upserts and monthly beta refresh."""
