"""Readers and writers: landed vendor files, JSON records and the Parquet warehouse."""
