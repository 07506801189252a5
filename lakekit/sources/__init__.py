"""Readers and writers: delimited text, nested JSON, Parquet, lake zones."""
