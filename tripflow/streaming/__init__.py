"""Structured Streaming loads and running aggregates over upload batches."""
