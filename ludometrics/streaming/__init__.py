"""Structured Streaming: incremental cleaning and report maintenance."""
