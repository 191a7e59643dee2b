"""Readers and writers for text files, Parquet tables and persisted state."""
