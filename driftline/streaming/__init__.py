"""Structured Streaming helpers: running bounded replays and stateful steps."""
