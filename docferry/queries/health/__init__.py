"""Health reports for the collection, indexes, update feed and write log."""
