"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

import math
import re
from collections import Counter
from datetime import datetime

import duckdb
from pyspark.sql import DataFrame

from waymark.definitions import render_reference_sql

TABLES = (
    "geo_events",
    "geo_events_new",
    "app_events",
    "cities",
    "city_timezones",
    "city_file",
    "localities",
)
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "VARCHAR[]": "array<string>"}


def connect(folder: str):
    conn = duckdb.connect(config={"temp_directory": ""})
    for table in TABLES:
        conn.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')"
        )
    return conn


def fetch_sql_rows(folder: str, query: str) -> list[tuple]:
    """Expand ``{name}`` and ``{name:log}`` placeholders to their reference SQL, run the query and return its rows."""
    rendered_sql = re.sub(
        r"\{([a-z_:]+)\}",
        lambda match: f"({render_reference_sql(*match[1].split(':'))})",
        query,
    )
    return [
        tuple(map(plain, row)) for row in connect(folder).sql(rendered_sql).fetchall()
    ]


def plain(value):
    """Normalize a value to a hashable form with SQL equality: time zones are dropped and NaN equals itself."""
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, list | dict):
        return tuple(map(plain, value.values() if isinstance(value, dict) else value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as normalized tuples, sorted ascending with nulls first. Timestamps are in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(map(plain, column.to_pylist()) for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [
            (value is not None, isinstance(value, str), value) for value in row
        ],
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""

    def sort_key(row):
        floats = [value for value in row if isinstance(value, float)]
        return (
            repr([None if isinstance(value, float) else value for value in row]),
            floats,
        )

    def values_match(left, right):
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            if both_floats
            else left == right
        )

    extra = sorted((Counter(actual) - Counter(expected)).elements(), key=sort_key)
    missing = sorted((Counter(expected) - Counter(actual)).elements(), key=sort_key)
    assert len(extra) == len(missing), f"extra {extra[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> None:
    expected = connect(folder).sql(query)
    types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(
        zip(expected.columns, types)
    ), f"{df.dtypes} differ from {expected.columns} {types}"
    assert_same_rows(
        collect_sorted_rows(df), [tuple(map(plain, row)) for row in expected.fetchall()]
    )
