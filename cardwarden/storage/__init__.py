"""Parquet tables on any Hadoop-compatible file system, and the warehouse built on them."""
