"""Readers and writers: raw Parquet tables, CSV extracts and the layered warehouse store."""
