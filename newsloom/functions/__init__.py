"""Column expression helpers for both batch and streaming queries."""
