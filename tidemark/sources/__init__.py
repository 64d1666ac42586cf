"""Readers, ingest (validation + dedup), bulk-file parsing and stored tables."""
