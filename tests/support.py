"""Test helpers for building small DataFrames and asserting on results."""

from __future__ import annotations

import math
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

from tieout import ComparisonDefinition, Rules
from tieout.frames import create_local_df

# Disable partition coalescing and automatic broadcast joins so plans match those for large tables.
LARGE_TABLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class Tables:
    """A directory of Parquet tables registered as DuckDB views."""

    def __init__(self, folder):
        self.folder = str(folder)
        self._connection = duckdb.connect()
        for path in Path(folder).glob("*.parquet"):
            self._connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )

    def query(self, sql: str) -> list[Row]:
        result = self._connection.sql(sql)
        row_factory = Row(*result.columns)
        return [row_factory(*row) for row in result.fetchall()]

    def assert_states(self, sql: str, actual_df: DataFrame) -> None:
        assert actual_df.columns == list(self._connection.sql(sql).columns)
        assert_rows_equal(actual_df, self.query(sql))


def make_df(spark, schema: str, *rows) -> DataFrame:
    return create_local_df(spark, rows, schema)


def make_keyed_definition(*key: str, exclude=(), **rules) -> ComparisonDefinition:
    return ComparisonDefinition(
        primary_key=key, exclude_columns=exclude, rules=Rules(**rules)
    )


def assert_rows_equal(actual_df: DataFrame, expected) -> None:
    """Assert that the rows match, ignoring row order and small floating-point differences."""
    actual_rows = sorted(map(_normalize_value, actual_df.collect()), key=_row_sort_key)
    expected_rows = sorted(map(_normalize_value, expected), key=_row_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(map(_values_equal, row, other)), (
            row,
            other,
        )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return bytes(value) if isinstance(value, bytearray) else value


def _row_sort_key(row: tuple) -> tuple:
    value_reprs = [
        str(v.normalize()) if isinstance(v, Decimal) else repr(v) for v in row
    ]
    is_float = [isinstance(value, float) for value in row]
    return [text for text, skip in zip(value_reprs, is_float) if not skip], value_reprs


def _values_equal(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        both_nan = math.isnan(value) and math.isnan(other)
        return both_nan or math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other
