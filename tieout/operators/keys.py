"""Key uniqueness checks. All of them use partial aggregation before the shuffle, so a heavily
skewed key costs no more than any other."""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tieout.errors import DuplicateKeys
from tieout.frames import union_all, unpivot
from tieout.functions.columns import any_of, get_bitmap_position, named, make_struct
from tieout.plans.definition import SIDES

IS_LEFT = "_tieout_is_left"


class SideKeyStats(NamedTuple):
    """One side's row count, number of distinct duplicate keys, and whether keys may contain nulls."""

    rows: int
    repeated_keys: int
    may_hold_nulls: bool = True


class KeyStats(NamedTuple):
    """Key statistics for both sides of a comparison."""

    left: SideKeyStats
    right: SideKeyStats

    @property
    def nulls_can_pair(self) -> bool:
        """Whether the join needs null-safe equality."""
        return self.left.may_hold_nulls and self.right.may_hold_nulls

    def require_unique(self) -> KeyStats:
        """Raise ``DuplicateKeys`` if either side has duplicate keys, checking the left first."""
        for side, stats in zip(SIDES, self):
            if stats.repeated_keys:
                raise DuplicateKeys(side, self)
        return self


class KeyStatsCache:
    """Thread-safe cache that computes key statistics once per immutable source and key."""

    def __init__(self) -> None:
        self._turns: dict[Hashable, Lock] = {}
        self._taken: dict[Hashable, SideKeyStats] = {}

    def of(self, source: Hashable, df: DataFrame, key: Sequence[str]) -> SideKeyStats:
        """Return the key statistics for ``source``, computing them from ``df`` on a cache miss."""
        cache_key = source, frozenset(key)
        with self._turns.setdefault(cache_key, Lock()):
            if cache_key not in self._taken:
                (self._taken[cache_key],) = _count_keys([df], key)
        return self._taken[cache_key]


def compute_key_stats(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> KeyStats:
    """Count the rows and duplicate keys on both sides, reading only the key columns."""
    return KeyStats(*_count_keys([left, right], key))


def _count_keys(dfs: Sequence[DataFrame], key: Sequence[str]) -> list[SideKeyStats]:
    """Compute key statistics per DataFrame, using a bitmap fast path where possible.

    Most keys end in a sequence number, so up to 64 consecutive keys can be packed into one bitmap
    word before the shuffle. They are unique if the word's set bit count equals its row count. If
    any word fails this check, fall back to grouping by the full key.
    """
    key_dfs = [df.select(*map(named, key)) for df in dfs]
    if all(isinstance(key_df.schema[-1].dataType, IntegralType) for key_df in key_dfs):
        stats = _aggregate_key_stats(key_dfs, in_words=True)
        if not any(side_stats.repeated_keys for side_stats in stats):
            return stats
    return _aggregate_key_stats(key_dfs, in_words=False)


def _aggregate_key_stats(
    key_dfs: Sequence[DataFrame], in_words: bool
) -> list[SideKeyStats]:
    def aggregate_side(index: int, key_df: DataFrame) -> DataFrame:
        *leading, last = columns = [named(name) for name in key_df.columns]
        word, bit = get_bitmap_position(last) if in_words else (last, F.lit(1))
        grouped_df = key_df.groupBy(*leading, word).agg(
            F.count("*").alias("_tieout_rows"),
            F.coalesce(F.bit_count(F.bit_or(bit)), F.lit(1)).alias("_tieout_keys"),
            F.bool_or(any_of(column.isNull() for column in columns)).alias(
                "_tieout_nulls"
            ),
        )
        return grouped_df.agg(
            F.lit(index),
            F.zeroifnull(F.sum("_tieout_rows")),
            F.count_if(F.col("_tieout_rows") > F.col("_tieout_keys")),
            F.count_if("_tieout_nulls") > 0,
        )

    stats_rows = union_all(
        [aggregate_side(*item) for item in enumerate(key_dfs)]
    ).collect()
    return [SideKeyStats(*counts) for _, *counts in sorted(stats_rows)]


def union_sides(
    left: DataFrame, right: DataFrame, columns: Sequence[Column]
) -> DataFrame:
    """Union ``columns`` from both sides, flagging each row's source with ``IS_LEFT``."""
    return left.select(*columns, F.lit(True).alias(IS_LEFT)).union(
        right.select(*columns, F.lit(False).alias(IS_LEFT))
    )


def is_from_side(side: str) -> Column:
    """Return whether a row of a ``union_sides`` result came from ``side``."""
    return F.col(IS_LEFT) if side == "left" else ~F.col(IS_LEFT)


def row_counts() -> list[Column]:
    """Return the ``left_rows`` and ``right_rows`` aggregates for a ``union_sides`` result."""
    return [F.count_if(is_from_side(side)).alias(f"{side}_rows") for side in SIDES]


def repeated_keys(
    left: DataFrame, right: DataFrame, key: Sequence[str], content: Sequence[str]
) -> DataFrame:
    """Return one row per duplicate key for each side on which it is duplicated.

    ``variant_count`` is the number of distinct ``content`` values among the key's rows: 1 means
    the same row was loaded more than once, and more than 1 means conflicting versions.
    """
    key_columns = [named(name) for name in key]
    columns = [*key_columns, *map(named, content)]
    variants_df = union_sides(left, right, columns).groupBy(*columns).agg(*row_counts())
    key_counts_df = variants_df.groupBy(*key_columns).agg(
        *[F.sum(f"{side}_rows").alias(f"{side}_rows") for side in SIDES],
        *[
            F.count_if(F.col(f"{side}_rows") > 0).alias(f"{side}_variants")
            for side in SIDES
        ],
    )
    side_structs = [
        F.when(
            F.col(f"{side}_rows") > 1,
            make_struct(
                side=side,
                row_count=F.col(f"{side}_rows"),
                variant_count=F.col(f"{side}_variants"),
                other_side_rows=F.col(f"{other_side}_rows"),
            ),
        )
        for side, other_side in (SIDES, SIDES[::-1])
    ]
    duplicates_df = key_counts_df.filter(F.greatest("left_rows", "right_rows") > 1)
    return unpivot(duplicates_df, side_structs, keep=key_columns).select(
        "side", *key_columns, "row_count", "variant_count", "other_side_rows"
    )
