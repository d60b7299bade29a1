"""Record selection filters and diagnostic reports."""
