"""Readers and writers: Parquet tables, ZIP archives, CSV folders, bulk-load files and databases."""
