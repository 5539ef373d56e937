"""Incremental, restartable ingestion of API fetches and CSV files."""
