"""Structured Streaming jobs: file ingestion and incremental ledger maintenance."""
