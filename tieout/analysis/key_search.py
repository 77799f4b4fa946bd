"""Discover candidate keys for views without a declared primary key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.frames import create_local_df
from tieout.functions.columns import named
from tieout.operators.keys import is_from_side, union_sides
from tieout.plans.definition import SIDES
from tieout.storage.scratch import TemporaryTable

# Each pass replicates every row once per column set. Remaining sets are deferred to the next pass.
SETS_PER_PASS = 32
# Maximum number of duplicate values sampled per column set, used to prune other candidates.
DUPLICATE_SAMPLES_PER_SET = 256

ColumnSet = frozenset[str]


def find_minimal_unique_keys(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Find all minimal combinations of ``columns`` that are unique on both sides.

    Rows are first deduplicated on ``columns``, and nulls compare equal. ``shared_keys`` is the
    number of key values present on both sides. The result is exact.

    Testing every subset would shuffle the table once per subset. Instead, each pass tests only
    the smallest remaining candidates. When one is not unique, two rows with a duplicate value
    usually agree on other columns too, so every subset of that agree set can be pruned.
    """
    if not columns:
        raise ValueError("give at least one candidate column")
    aliases = [f"c{i}" for i in range(len(columns))]
    distinct_df = (
        union_sides(
            left,
            right,
            [named(name).alias(alias) for name, alias in zip(columns, aliases)],
        )
        .groupBy(*aliases)
        .agg(*[F.bool_or(is_from_side(side)).alias(f"in_{side}") for side in SIDES])
    )
    candidates = {frozenset([alias]) for alias in aliases}
    shared_counts = {}
    with TemporaryTable(distinct_df) as df:
        while untested := candidates - shared_counts.keys():
            batch = sorted(untested, key=lambda cols: (len(cols), sorted(cols)))[
                :SETS_PER_PASS
            ]
            exploded_df = _explode_column_sets(df, batch, aliases)
            batch_counts, duplicate_hashes = _count_values(exploded_df)
            shared_counts |= {
                cols: batch_counts.get(i, 0) for i, cols in enumerate(batch)
            }
            for agree_set in (
                _find_agree_sets(exploded_df, duplicate_hashes, aliases)
                if duplicate_hashes
                else ()
            ):
                candidates = _refine_candidates(candidates, agree_set, aliases)

    result_rows = []
    for candidate in candidates:
        names = [name for name, alias in zip(columns, aliases) if alias in candidate]
        result_rows.append((",".join(names), len(names), shared_counts[candidate]))
    schema = "key_columns string, column_count int, shared_keys bigint"
    return create_local_df(left.sparkSession, sorted(result_rows), schema)


def _explode_column_sets(
    df: DataFrame, column_sets: list[ColumnSet], aliases: list[str]
) -> DataFrame:
    """Replicate rows per column set, adding its index (``number``) and projection (``value``)."""
    set_index, fields = F.col("number"), []
    for alias in aliases:
        set_indices = [
            i for i, column_set in enumerate(column_sets) if alias in column_set
        ]
        fields.append(F.when(set_index.isin(set_indices), F.col(alias)).alias(alias))
    exploded_df = df.withColumn(
        "number", F.explode(F.lit(list(range(len(column_sets)))))
    )
    return exploded_df.withColumn("value", F.struct(*fields))


def _hash_set_value() -> Column:
    return F.xxhash64("number", "value")


def _count_values(exploded_df: DataFrame) -> tuple[dict[int, int], list[int]]:
    """Return per-set counts of values present on both sides, and hashes of sampled duplicates."""
    row_counts = [F.col(f"{side}_rows") for side in SIDES]
    stats_df = (
        exploded_df.groupBy("number", "value")
        .agg(*[F.count_if(f"in_{side}").alias(f"{side}_rows") for side in SIDES])
        .groupBy("number", F.pmod(_hash_set_value(), F.lit(DUPLICATE_SAMPLES_PER_SET)))
        .agg(
            F.count_if(F.least(*row_counts) > 0),
            F.min(F.when(F.greatest(*row_counts) > 1, _hash_set_value())),
        )
    )
    shared_counts, duplicate_hashes = {}, []
    for set_index, _, shared_count, duplicate_hash in stats_df.collect():
        shared_counts[set_index] = shared_counts.get(set_index, 0) + shared_count
        duplicate_hashes += [] if duplicate_hash is None else [duplicate_hash]
    return shared_counts, duplicate_hashes


def _find_agree_sets(
    exploded_df: DataFrame, duplicate_hashes: list[int], aliases: list[str]
) -> set[ColumnSet]:
    """For each duplicate value, find the columns on which two same-side rows sharing it agree."""

    def build_agree_set(side: str) -> Column:
        row = F.when(F.col(f"in_{side}"), F.struct(*aliases))
        first, last = F.min(row), F.max(row)
        equal_cols = [
            F.when(first[alias].eqNullSafe(last[alias]), alias) for alias in aliases
        ]
        return F.when(first != last, F.array_compact(F.array(*equal_cols)))

    duplicate_groups = exploded_df.filter(
        _hash_set_value().isin(duplicate_hashes)
    ).groupBy("number", "value")
    agree_set_rows = (
        duplicate_groups.agg(*map(build_agree_set, SIDES))
        .drop("number", "value")
        .collect()
    )
    return {frozenset(columns) for row in agree_set_rows for columns in row if columns}


def _refine_candidates(
    candidates: set[ColumnSet], agree_set: ColumnSet, aliases: Iterable[str]
) -> set:
    """Replace candidates contained in ``agree_set`` with their minimal supersets that are not."""
    retained = {cols for cols in candidates if not cols <= agree_set}
    extended = {
        cols | {alias}
        for alias in aliases
        if alias not in agree_set
        for cols in candidates - retained
    }
    return retained | {
        cols for cols in extended if not any(other <= cols for other in retained)
    }
