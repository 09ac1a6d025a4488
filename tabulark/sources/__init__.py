"""Readers and writers: Parquet tables, CSV, JSON, HTTP endpoints and SQL databases."""
