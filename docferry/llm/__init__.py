"""Prepare a text corpus for training a language model.

Each module listed in this package's README.md implements one operator over a DataFrame of documents
with `doc_id` (long) and `text` (string) columns. Nothing else in docferry depends on this package.
"""
