"""Readers and writers for published files, Parquet tables and relational databases."""
