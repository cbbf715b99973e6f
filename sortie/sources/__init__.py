"""Readers and writers: Parquet tables, raw CSV logs, CSV export."""
