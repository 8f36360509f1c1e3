"""Structured Streaming jobs. Each starts and returns a query that can resume from a checkpoint."""
