"""Readers and writers: parquet tables, graph text files and result logs."""
