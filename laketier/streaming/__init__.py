"""Structured Streaming feeds and the handlers that write their micro-batches to tables."""
