"""Readers and writers: parquet tables, delimited text folders and catalog tables."""
