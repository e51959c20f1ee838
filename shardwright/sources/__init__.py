"""Readers and writers for Parquet tables, JSON Lines and commit metadata."""
