"""Readers and writers: Parquet tables, raw text and CSV deliveries, ranking files."""
