"""Clients that executors use to call the embedding model and the search service."""
