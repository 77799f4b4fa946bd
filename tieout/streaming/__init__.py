"""Incremental reconciliation with Structured Streaming."""
