"""Incremental maintenance of derived tables, in batch loops and as Structured Streaming queries."""
