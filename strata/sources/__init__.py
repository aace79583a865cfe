"""Readers and writers: Parquet tables, delimited text, stored documents and stored JSON responses."""
