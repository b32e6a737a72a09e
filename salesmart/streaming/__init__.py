"""Streaming jobs: exactly-once file ingest, an incrementally maintained fact, continuous
cleaning, first-landing deduplication and running aggregates over landed sales."""
