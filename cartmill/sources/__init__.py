"""Readers and writers for raw CSV and JSON files, Parquet directories, catalog tables and databases."""
