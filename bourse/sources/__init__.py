"""Readers and writers: CSV, Parquet tables, JSON-lines folders, message logs, JDBC."""
