"""Reusable DataFrame operators: deduplication, in-group ordering, history, lookups."""
