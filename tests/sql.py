"""Helpers for running the plans' SQL definitions in DuckDB and comparing results."""

from datetime import UTC, datetime
from math import isclose

import duckdb

from adtally.plans.definitions import build_sql_definition
from adtally.sources.inputs import INPUT_SCHEMAS


def create_duckdb_connection(data_dir, *definitions):
    """Return an in-process DuckDB connection with a view per input table and a table per named definition."""
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    for name in definitions:
        connection.sql(build_sql_definition(name)).create(name)
    return connection


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        sorted(map(_normalize_value, table.to_pylist()), key=_row_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _normalize_value(value):
    if isinstance(value, dict | list):
        return tuple(
            map(_normalize_value, value.values() if isinstance(value, dict) else value)
        )
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _row_sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        (value is None, value)
        for value in row
        if value is None or isinstance(value, float)
    ]


def _is_close(first, second):
    if isinstance(first, tuple) and isinstance(second, tuple):
        return len(first) == len(second) and all(map(_is_close, first, second))
    if isinstance(first, float) and isinstance(second, float):
        return isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
    return type(first) is type(second) and first == second
