"""Scheduled batch jobs: ingestion, quality-gated loads, refresh, publishing and reporting."""
