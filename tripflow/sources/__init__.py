"""Readers and writers: Parquet tables, CSV exports and JDBC tables."""
