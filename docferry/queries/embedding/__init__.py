"""Queries that call the embedding model and process its call log."""
