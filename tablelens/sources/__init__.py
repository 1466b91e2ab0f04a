"""Readers and writers for Parquet tables, CSV folders, delimited files and incrementally loaded tables."""
