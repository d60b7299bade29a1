"""Readers for collections, stored schemas, raw exports and replayed feeds."""
