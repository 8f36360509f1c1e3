"""Batch jobs with caller-specified input and output locations."""
