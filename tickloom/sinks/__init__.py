"""Atomic loads into Parquet tables and SQL databases."""
