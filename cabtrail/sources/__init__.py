"""Readers and writers for segment, trip and revenue text files, Parquet tables and keyed tables."""
