"""Structured Streaming jobs: the same stages as the batch jobs, run incrementally with checkpoints."""
