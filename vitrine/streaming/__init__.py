"""Incremental jobs on Structured Streaming: cleaned events, session metrics,
hourly counts and the order-item upsert."""
