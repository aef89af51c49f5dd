"""Batch jobs: operator pipelines that write to a table store, and the reports that read from it."""
