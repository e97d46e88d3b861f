"""Structured Streaming jobs: the stateful page extract and running reject counts."""
