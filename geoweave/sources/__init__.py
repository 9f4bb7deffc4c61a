"""Readers of the batch tables, stream sources and table sinks."""
