"""Structured Streaming jobs. Each applies a batch job to one micro-batch at a time."""
