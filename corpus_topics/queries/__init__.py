"""Predefined jobs and reports over an archive's tables.

Each query takes a SparkSession and the data directory, and returns a DataFrame. Queries that write
data also accept an output directory, which defaults to a new path in the session's shared folder.

For a module ``x``, ``x_sql`` holds the equivalent DuckDB SQL that the tests use as a reference.
"""
