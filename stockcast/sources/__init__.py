"""Readers and writers: workbooks, CSV, Parquet tables and publishing targets."""
