"""Structured Streaming jobs: decoding, always-current tables and the enrichment changelog."""
