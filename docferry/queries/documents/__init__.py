"""Queries that transform documents into index and model payload formats."""
