"""Running totals and ranks within groups of any size.

A window function sorts each group in a single task. These operators produce the same results while
distributing a single group, or the whole table, across the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.distributed.joins import SALT, salted
from tieout.frames import null_safe_join
from tieout.functions.columns import named, make_struct
from tieout.session import get_shuffle_partitions
from tieout.storage.scratch import materialize

# Maximum candidate rows per group that ``take_ordered_per_group`` sends to a single task.
SHORTLIST_ROWS = 1_000_000
# Number of sampled rows below the cutoff that ``take_ordered`` uses to prefilter a table.
_SAMPLED_BELOW_CUT = 200

_SLICE, _HERE = "_tieout_slice", "_tieout_here"
_EARLIER = "_tieout_earlier"
_LATER = "_tieout_later"

# Window frames.
_BEFORE = (Window.unboundedPreceding, -1)
_AFTER = (1, Window.unboundedFollowing)
_WHOLE = (Window.unboundedPreceding, Window.unboundedFollowing)


class Measure(NamedTuple):
    """A value expression, its aggregate function, and a function that merges partial aggregates."""

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[..., Column]


def sum_measure(value: Column) -> Measure:
    """Build a measure for the sum of ``value``, or 0 if there are no rows."""
    return Measure(
        value, F.sum, lambda *partials: sum(F.coalesce(p, F.lit(0)) for p in partials)
    )


def max_measure(value: Column) -> Measure:
    """Build a measure for the maximum non-null ``value``, or null if there are no rows."""
    return Measure(value, F.max, F.greatest)


def min_measure(value: Column) -> Measure:
    """Build a measure for the minimum non-null ``value``, or null if there are no rows."""
    return Measure(value, F.min, F.least)


def add_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: Measure,
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_total`` for each measure.

    The first aggregates the preceding rows of the group, the second the whole group.
    ``order_by`` must be unique within each group.

    Rows are range-partitioned and windows run within each partition. A group that spans partitions
    is then merged with its partial aggregates from the others. Only a partition's first and last
    group can cross a boundary, so the offsets table has at most two rows per shuffle partition and
    is broadcast. Range boundaries are sampled, so the partitioned rows are materialized to keep
    both reads consistent.
    """
    group_cols = [named(name) for name in group_by]
    repartitioned = df.repartitionByRange(*group_cols, *order_by)
    with_partition_id = materialize(
        repartitioned.withColumn(_SLICE, F.spark_partition_id())
    )

    window = Window.partitionBy(_SLICE, *group_cols).orderBy(*order_by)
    result_cols = {}
    for name, (value, agg_fn, merge_fn) in measures.items():
        preceding = F.col(_EARLIER)[name]
        following = F.col(_LATER)[name]
        local_before, local_total = (
            agg_fn(value).over(window.rowsBetween(*frame))
            for frame in (_BEFORE, _WHOLE)
        )
        result_cols[f"{name}_before"] = merge_fn(preceding, local_before)
        result_cols[f"{name}_total"] = merge_fn(preceding, local_total, following)
    offsets = F.broadcast(
        _compute_partition_offsets(with_partition_id, group_by, measures)
    )
    # Hashing the partition ids would assign several ranges to some tasks and none to others.
    partitioned_by_id = with_partition_id.repartitionById(
        get_shuffle_partitions(df.sparkSession), _SLICE
    )
    joined = null_safe_join(partitioned_by_id, offsets, [_SLICE, *group_by], "left")
    return joined.withColumns(result_cols).drop(_SLICE, _EARLIER, _LATER)


def _compute_partition_offsets(
    df: DataFrame, group_by: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Aggregate each partition's first and last group over preceding and following partitions."""
    group_cols = [named(name) for name in group_by]
    if group_by:
        group_key = F.struct(*group_cols)
        boundary_keys = F.array(F.min(group_key), F.max(group_key)).alias("ends")
        boundary_groups = (
            df.groupBy(_SLICE).agg(boundary_keys).select(_SLICE, F.inline("ends"))
        )
        df = null_safe_join(
            df, F.broadcast(boundary_groups), [_SLICE, *group_by], "left_semi"
        )
    partial_aggs = make_struct(
        **{name: agg_fn(value) for name, (value, agg_fn, _) in measures.items()}
    )
    per_partition = df.groupBy(_SLICE, *group_cols).agg(partial_aggs.alias(_HERE))

    # One row per partition. Without groups, a constant avoids Spark's unpartitioned window warning.
    group_window = Window.partitionBy(*group_cols or [F.col(_SLICE).isNull()]).orderBy(
        _SLICE
    )
    offset_cols = []
    for alias, frame in ((_EARLIER, _BEFORE), (_LATER, _AFTER)):
        window = group_window.rowsBetween(*frame)
        aggs = {
            name: m.fold(F.col(_HERE)[name]).over(window)
            for name, m in measures.items()
        }
        offset_cols.append(make_struct(**aggs).alias(alias))
    return per_partition.select(_SLICE, *group_cols, *offset_cols)


def numbered(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    place: str = "place",
    size: str = "group_size",
) -> DataFrame:
    """Add a 1-based row number per group (``place``) and the group's row count (``size``)."""
    with_counts = add_running_aggregates(
        df, group_by, order_by, _tieout_rows=sum_measure(F.lit(1))
    )
    return with_counts.select(
        *map(named, df.columns),
        (F.col("_tieout_rows_before") + 1).alias(place),
        F.col("_tieout_rows_total").alias(size),
    )


def take_ordered_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    place: str = "place",
    size: str = "group_size",
) -> DataFrame:
    """Return each group's first ``limit`` rows, with their rank (``place``) and its full ``size``.

    For a small limit, each task or salt bucket selects its local top N, and only those candidates
    are ranked in a single task. Group sizes are counted separately. For a large limit, all rows
    are numbered.
    """
    if not _candidates_fit_in_task(df, limit):
        return numbered(df, group_by, order_by, place, size).filter(
            named(place) <= limit
        )
    group_cols = [named(name) for name in group_by]

    def take_top_n(input_df: DataFrame, *salt_cols: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*group_cols, *salt_cols).orderBy(*order_by)
        )
        return (
            input_df.withColumn(place, rank)
            .filter(named(place) <= limit)
            .drop(*salt_cols)
        )

    # Up to this threshold, Spark applies the per-group limit within each task before the shuffle.
    pushdown_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    candidates = (
        df if limit <= pushdown_threshold else take_top_n(salted(df, order_by), SALT)
    )
    ranked = take_top_n(candidates).withColumn(place, named(place).cast("bigint"))
    return null_safe_join(
        ranked, df.groupBy(*group_cols).agg(F.count("*").alias(size)), group_by
    )


def take_ordered(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows in order, avoiding a single-task merge for large limits."""
    if _candidates_fit_in_task(df, limit):
        return df.orderBy(*order_by).limit(limit)
    temp_cols = ("_tieout_place", "_tieout_size")
    return take_ordered_per_group(
        _prefilter_by_sampled_cutoff(df, order_by, limit),
        [],
        order_by,
        limit,
        *temp_cols,
    ).drop(*temp_cols)


def _prefilter_by_sampled_cutoff(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Keep roughly the first ``2 * limit`` rows in sort order to avoid sorting the whole table.

    The cutoff is estimated from a sample and verified with a count. If it leaves fewer than
    ``limit`` rows, all rows are returned.
    """
    sort_key = F.struct(*order_by)
    sample_modulus = ceil(2 * limit / _SAMPLED_BELOW_CUT)
    sample = df.filter(F.pmod(F.xxhash64(*order_by), F.lit(sample_modulus)) == 0)
    cutoff = (
        sample.select(sort_key.alias("cut"))
        .orderBy("cut")
        .offset(_SAMPLED_BELOW_CUT)
        .limit(1)
    )
    candidates = materialize(
        df.filter(F.coalesce(sort_key <= cutoff.scalar(), F.lit(True)))
    )
    return candidates if candidates.count() >= limit else df


def _candidates_fit_in_task(df: DataFrame, limit: int) -> bool:
    return limit * get_shuffle_partitions(df.sparkSession) <= SHORTLIST_ROWS
