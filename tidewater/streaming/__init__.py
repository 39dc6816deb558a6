"""Structured Streaming jobs: ingest with quarantine, running totals and windowed totals."""
