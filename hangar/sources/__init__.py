"""Readers and writers: Parquet tables, landed ZIP archives, CSV folders and registry files."""
