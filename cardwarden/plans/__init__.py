"""Predefined jobs. Each takes a session and a Parquet extract directory or a warehouse, and returns its result.

Plans that write data use a new warehouse under ``spark.checkpoint.dir`` and return the data read back from it,
so they can run without affecting a live warehouse. Where a plan can be expressed in plain SQL, a ``.sql`` file
with the same name in its package holds the equivalent DuckDB query.
"""
