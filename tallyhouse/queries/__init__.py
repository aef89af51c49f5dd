"""Predefined queries over a data directory, grouped by topic.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Queries that
write tables use a temporary store; to persist the tables, call the underlying job in
`tallyhouse.plans` or `tallyhouse.streaming` with your own store.

Where a query can be expressed in plain SQL, a ``.sql`` file next to the function provides a DuckDB
reference implementation. It documents the expected result, and the tests compare the query to it.
"""
