"""Structured Streaming jobs: current-state upserts, de-duplicated ingest, hourly gateway health."""
