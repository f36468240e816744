"""Sinks for Parquet tables and search indexes. Nothing here overwrites or deletes a file."""
