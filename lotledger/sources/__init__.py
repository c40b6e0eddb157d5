"""Readers and writers for landing files, Parquet directories, catalog tables and databases."""
