"""Load nested documents from a collection into a search index with PySpark.

See `docferry.plans.reindex` for the batch jobs and `docferry.streaming` for the streaming jobs.
Importing the package has no side effects.
"""
