"""Batch jobs that write an index."""
