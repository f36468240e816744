"""Helpers for comparing DataFrames with expected rows or SQL results, and inspecting plans."""

import contextlib
import io
import re
from pathlib import Path

import duckdb
import pytest


def collect_sorted_rows(df):
    """Collect rows as tuples, sorted by non-float values so rounding cannot affect the order."""
    return sort_rows(df.collect())


def sort_rows(rows):
    def non_float_sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    return sorted((tuple(row) for row in rows), key=non_float_sort_key)


def assert_rows_equal(df, expected):
    """Assert that rows match in any order: floats to nine digits, all other values exactly."""
    approx_rows = [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v
            for v in row
        )
        for row in sort_rows(expected)
    ]
    assert collect_sorted_rows(df) == approx_rows


def run_duckdb_query(sql, data_dir):
    """Run a DuckDB query over an archive's Parquet tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, sql, data_dir):
    columns, expected = run_duckdb_query(sql, data_dir)
    assert df.columns == columns
    assert_rows_equal(df, expected)


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_shuffle_columns(df):
    """Return the input column names of each shuffle exchange in the query plan."""
    exchange_inputs = re.findall(
        r"(?m)^\(\d+\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(df)
    )
    return [re.findall(r"(\w+)#", columns) for columns in exchange_inputs]
