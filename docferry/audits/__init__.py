"""Read-only reports on the collection, the indexes, the update feed and the logs."""
