"""Queries that read raw exports."""
