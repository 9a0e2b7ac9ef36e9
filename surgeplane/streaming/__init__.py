"""Structured Streaming jobs: landing, live rates, ingest and listening."""
