"""Output folders and scratch tables whose writes are safe to retry after a failure."""
