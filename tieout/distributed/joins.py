"""Null-safe joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.frames import null_safe_join
from tieout.functions.columns import named
from tieout.session import get_shuffle_partitions

# A table of ids is broadcast only if its row count is known and does not exceed this threshold.
BROADCAST_ROWS = 500_000

SALT = "_tieout_salt"


def salted(df: DataFrame, spread_by: Sequence[Column | str]) -> DataFrame:
    """Add a ``SALT`` column that splits each group into one bucket per shuffle partition.

    The salt is a hash of ``spread_by`` rather than a random number, so a task retried after an
    executor failure sends every row to the same partition.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return df.withColumn(SALT, F.pmod(F.xxhash64(*spread_by), F.lit(num_partitions)))


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[Column | str],
    how: str = "left",
    row_count: int | None = None,
    table_rows: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` that has at most one row per join key.

    If ``table_rows`` is given and within the broadcast threshold, the table is broadcast. If
    instead ``row_count`` (the size of ``df``) is, only the matching lookup rows are broadcast.

    Otherwise ``df`` is salted by ``spread_by``, which must distinguish its rows, and each lookup
    row is replicated only to the salts where its key occurs. This distributes hot keys across all
    tasks without replicating rare ones.
    """
    key_cols = [named(name) for name in on]
    if _is_broadcastable(table_rows):
        return null_safe_join(df, F.broadcast(table), on, how)
    if _is_broadcastable(row_count):
        filtered_lookup = null_safe_join(
            table, F.broadcast(df.select(*key_cols)), on, "left_semi"
        )
        return null_safe_join(df, F.broadcast(filtered_lookup), on, how)
    df = salted(df, spread_by)
    salted_keys = df.select(*key_cols, SALT).distinct()
    return null_safe_join(
        df, null_safe_join(salted_keys, table, on), [*on, SALT], how
    ).drop(SALT)


def filter_by_keys(
    df: DataFrame, keys: DataFrame, on: Sequence[str], weight: Column
) -> DataFrame:
    """Return the rows whose key is in ``keys``. ``weight`` is the row count of each key.

    Salting cannot separate identical rows, so the hottest keys (one per shuffle partition) are
    broadcast instead and their rows are never shuffled. Every other key fits an average partition.
    """
    key_cols = [named(name) for name in on]
    hot_keys = keys.orderBy(weight.desc(), *key_cols).limit(
        get_shuffle_partitions(df.sparkSession)
    )
    hot_keys = F.broadcast(hot_keys.select(*key_cols))
    non_skewed = null_safe_join(
        null_safe_join(df, hot_keys, on, "left_anti"),
        keys.select(*key_cols),
        on,
        "left_semi",
    )
    return null_safe_join(df, hot_keys, on, "left_semi").union(non_skewed)


def _is_broadcastable(row_count: int | None) -> bool:
    return row_count is not None and row_count <= BROADCAST_ROWS
