"""Readers and writers for CSV folders, line archives, Parquet tables and shared scratch storage."""
