"""Reconcile views that have duplicate keys or no usable key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.distributed.joins import filter_by_keys
from tieout.functions.columns import any_of, named, make_struct
from tieout.functions.values import (
    canonicalize,
    exact_difference,
    exact_sum,
    get_sum_type,
    values_differ,
)
from tieout.operators.keys import IS_LEFT, is_from_side, row_counts, union_sides
from tieout.operators.status import AMBIGUOUS, classify
from tieout.plans.definition import SIDES, Rules
from tieout.sources.staging import normalize_nulls


def filter_unique_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs exactly once."""
    values = [
        F.first(named(name)).alias(name) for name in df.columns if name not in key
    ]
    grouped_df = df.groupBy(*map(named, key)).agg(
        F.count("*").alias("_tieout_rows"), *values
    )
    return grouped_df.filter(F.col("_tieout_rows") == 1).select(*map(named, df.columns))


def ambiguous_rows(
    df: DataFrame, status_df: DataFrame, key: Sequence[str], count: str
) -> DataFrame:
    """Return all rows from one side whose ``key_status`` is ambiguous, for quarantine.

    ``count`` names the column of ``status_df`` that holds this side's row count per key.
    """
    ambiguous_keys_df = status_df.filter(F.col("key_status") == AMBIGUOUS)
    return filter_by_keys(df, ambiguous_keys_df, key, weight=F.col(count))


def compare_latest_versions(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    version: Sequence[str],
    content: Sequence[str],
    rules: Rules = Rules(),
) -> DataFrame:
    """Return each key's ``key_status``, comparing only the ``content`` of its latest rows.

    The latest rows have the highest ``version`` values, with nulls sorting lowest. A key is
    ambiguous if its latest rows conflict within one side. ``left_version`` and ``right_version``
    hold the first version column. Only the string normalization rules apply.

    Two aggregations replace a ranking window to avoid shuffling all of a key's rows to one task.
    """
    key_columns = [named(name) for name in key]
    columns = [
        *key_columns,
        F.struct(*map(named, version)).alias("_version"),
        F.struct(*_normalize_columns(left, content, rules)).alias("_content"),
    ]
    versions_df = (
        union_sides(normalize_nulls(left), normalize_nulls(right), columns)
        .groupBy(*key_columns, IS_LEFT, "_version")
        .agg(F.min("_content").alias("_least"), F.max("_content").alias("_greatest"))
    )
    candidate = make_struct(
        version=F.col("_version"),
        content=F.col("_least"),
        conflict=F.col("_least") != F.col("_greatest"),
    )
    latest_df = versions_df.groupBy(*key_columns).agg(
        *[
            F.max(F.when(is_from_side(side), candidate)).alias(f"_{side}")
            for side in SIDES
        ]
    )
    left_record, right_record = records = [F.col(f"_{side}") for side in SIDES]
    status = F.when(any_of(r["conflict"] for r in records), AMBIGUOUS).otherwise(
        classify(
            left_record.isNotNull(),
            right_record.isNotNull(),
            left_record["content"] != right_record["content"],
        )
    )
    version_columns = [
        r["version"][version[0]].alias(f"{s}_version") for s, r in zip(SIDES, records)
    ]
    return latest_df.select(*key_columns, *version_columns, status.alias("key_status"))


def content_differences(
    left: DataFrame, right: DataFrame, content: Sequence[str], rules: Rules = Rules()
) -> DataFrame:
    """Return the ``content`` values whose row counts differ between sides, with both counts.

    No key is required. Strings in the output are normalized according to ``rules``.
    """
    columns = _normalize_columns(left, content, rules)
    return (
        union_sides(normalize_nulls(left), normalize_nulls(right), columns)
        .groupBy(*map(named, content))
        .agg(*row_counts())
        .filter(F.col("left_rows") != F.col("right_rows"))
    )


def compare_totals(
    left: DataFrame,
    right: DataFrame,
    group_by: Sequence[Column],
    amount_column: str,
    tolerance: float,
) -> DataFrame:
    """Compare row counts and exact sums of ``amount_column`` per group when rows cannot be joined.

    A group matches if its counts are equal and its sums differ by at most ``tolerance``.
    """
    data_type = left.schema[amount_column].dataType
    columns = [*group_by, named(amount_column).alias("_amount")]
    union_df = union_sides(normalize_nulls(left), normalize_nulls(right), columns)
    value = F.col("_amount")
    totals_df = union_df.groupBy(*map(named, union_df.columns[: len(group_by)])).agg(
        *row_counts(),
        *[
            exact_sum(F.when(is_from_side(s), value), data_type).alias(f"{s}_amount")
            for s in SIDES
        ],
    )
    left_rows = F.col("left_rows")
    right_rows = F.col("right_rows")
    amounts = F.col("left_amount"), F.col("right_amount")
    amounts_differ = values_differ(
        *amounts, get_sum_type(data_type), Rules(numeric_tolerance=tolerance)
    )
    status = classify(
        left_rows > 0, right_rows > 0, (left_rows != right_rows) | amounts_differ
    )
    return totals_df.withColumns(
        {"amount_gap": exact_difference(*amounts, data_type), "group_status": status}
    )


def _normalize_columns(
    df: DataFrame, names: Sequence[str], rules: Rules
) -> list[Column]:
    return [
        canonicalize(named(n), df.schema[n].dataType, rules).alias(n) for n in names
    ]
