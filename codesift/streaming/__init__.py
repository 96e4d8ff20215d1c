"""Structured Streaming jobs: the snippet analyzer over arriving submissions and live label counts."""
