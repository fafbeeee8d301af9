"""Readers and writers for delivered files, Parquet tables and exported documents."""
