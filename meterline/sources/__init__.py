"""Readers and writers: Parquet trip files and topic records."""
