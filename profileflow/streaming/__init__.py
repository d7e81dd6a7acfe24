"""Structured Streaming jobs: the consumer, running aggregates and the publisher."""
