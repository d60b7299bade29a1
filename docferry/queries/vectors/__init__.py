"""Quality checks for the indexed vectors."""
