"""Sinks for Parquet indexes, search services and Spark connectors."""
