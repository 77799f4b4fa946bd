"""Break down comparison exceptions by dimension and quantify their monetary impact."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.frames import create_local_df, unpivot
from tieout.functions.columns import named, ratio, make_struct
from tieout.functions.values import exact_sum
from tieout.operators.comparison import Comparison
from tieout.operators.status import (
    DIFFERENT,
    LEFT_ONLY,
    MATCHING,
    RIGHT_ONLY,
    STATUSES,
    total_key_count,
    match_rate,
    status_counts,
)
from tieout.plans.definition import SIDES
from tieout.storage.scratch import materialize


def compute_segment_match_rates(
    comparison: Comparison, grains: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute status counts and match rates for each named grouping set in ``grains``.

    Keys are grouped by their prevailing values after text normalization. Columns outside a row's
    grain are null. An empty grain produces the grand total, even for empty tables.
    """
    columns = list(dict.fromkeys(name for grain in grains.values() for name in grain))
    group_cols = [
        comparison.normalized(n, comparison.prevailing(n)).alias(n) for n in columns
    ]
    base_counts_df = comparison.pairs.groupBy(*group_cols).agg(
        *status_counts(comparison.status)
    )
    # Roll up subtotals from the finest grain to avoid replicating every pair once per grain.
    grain_structs = [
        make_struct(
            grain=grain,
            **{n: F.when(F.lit(n in grain_cols), named(n)) for n in columns},
        )
        for grain, grain_cols in grains.items()
    ]
    expanded_df = unpivot(base_counts_df, grain_structs, keep=STATUSES)
    zero_counts = [0] * len(STATUSES)
    null_group = [None] * len(columns)
    total_rows = [
        (*zero_counts, grain, *null_group) for grain, cols in grains.items() if not cols
    ]
    return (
        expanded_df.union(
            create_local_df(expanded_df.sparkSession, total_rows, expanded_df.schema)
        )
        .groupBy("grain", *map(named, columns))
        .agg(*[F.sum(status).alias(status) for status in STATUSES])
        .select("*", match_rate())
    )


def compute_daily_match_rates(
    comparison: Comparison, time_col: str, day_col: str, trailing_days: int = 7
) -> DataFrame:
    """Compute status counts and match rates per date of the prevailing ``time_col``, including null.
    The date is output as ``day_col``; ``trailing_rate`` spans ``trailing_days`` calendar days.
    """
    date = comparison.prevailing(time_col).cast("date").alias("date")
    daily_counts_df = comparison.pairs.groupBy(date).agg(
        *status_counts(comparison.status)
    )
    # Explode each day's counts onto the following days to avoid an unpartitioned window.
    lag = F.explode(F.sequence(F.lit(0), F.lit(trailing_days - 1))).alias("lag")
    is_same_day = F.col("lag") == 0
    return (
        daily_counts_df.select("*", lag)
        .groupBy(F.date_add("date", "lag").alias(day_col))
        .agg(
            *[
                F.sum(F.when(is_same_day, F.col(status))).alias(status)
                for status in STATUSES
            ],
            ratio(F.sum(MATCHING), F.sum(total_key_count())).alias("trailing_rate"),
        )
        .filter(F.isnotnull(MATCHING))
        .select(
            named(day_col),
            *STATUSES,
            match_rate(),
            F.when(named(day_col).isNotNull(), F.col("trailing_rate")).alias(
                "trailing_rate"
            ),
        )
    )


def roll_up_document_statuses(
    comparison: Comparison, document_key: Sequence[str], status_col: str
) -> DataFrame:
    """Roll up line statuses to one row per ``document_key``.

    ``status_col`` is left-only or right-only if all lines share that status. Otherwise it is
    lines_differ if any line is unmatched, else values_differ if any line differs, else matching.
    """
    status = (
        F.when(F.col(LEFT_ONLY) == total_key_count(), LEFT_ONLY)
        .when(F.col(RIGHT_ONLY) == total_key_count(), RIGHT_ONLY)
        .when(F.col(LEFT_ONLY) + F.col(RIGHT_ONLY) > 0, "lines_differ")
        .when(F.col(DIFFERENT) > 0, "values_differ")
        .otherwise(MATCHING)
    )
    documents = comparison.pairs.groupBy(
        [comparison.prevailing(n).alias(n) for n in document_key]
    )
    return documents.agg(*status_counts(comparison.status)).withColumn(
        status_col, status
    )


def rank_owners_by_discrepancy(
    comparison: Comparison, owner_col: str, amount_col: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` owners with exceptions by discrepancy, with the rank in ``place``.

    ``amount_at_stake`` sums the absolute differences; a missing row or null amount counts as 0.
    The result is materialized so that joining owner names does not recompute the comparison.
    """
    left, right = (F.zeroifnull(comparison.value(side, amount_col)) for side in SIDES)
    discrepancy = exact_sum(
        F.abs(right - left), comparison.layout[amount_col].data_type
    )
    sort_order = [F.desc("amount_at_stake"), named(owner_col)]
    top_owners_df = (
        comparison.pairs.groupBy(comparison.prevailing(owner_col).alias(owner_col))
        .agg(
            F.count("*").alias("key_count"),
            F.count_if(comparison.status != MATCHING).alias("exception_count"),
            discrepancy.alias("amount_at_stake"),
        )
        .filter(named(owner_col).isNotNull() & (F.col("exception_count") > 0))
        .orderBy(*sort_order)
        .limit(limit)
    )
    # Owners are non-null here, so the window has a single partition of at most `limit` rows.
    rank_window = Window.partitionBy(named(owner_col).isNull()).orderBy(*sort_order)
    return materialize(
        top_owners_df.select(F.row_number().over(rank_window).alias("place"), "*")
    )


def bridge_totals(comparison: Comparison, amount_col: str, unit_col: str) -> DataFrame:
    """Build an exact bridge from the left total to the right total per unit (e.g. currency):

    right = left - left only - moved out + changed + moved in + right only

    A pair counts as moved if its ``unit_col`` value differs between the sides.
    """
    units = {
        f"{s}_unit": comparison.normalized(unit_col, comparison.value(s, unit_col))
        for s in SIDES
    }
    data_type = comparison.layout[amount_col].data_type
    # Aggregate per (left unit, right unit) transition, then emit an entry for each side's unit.
    transitions_df = (
        comparison.pairs.withColumns(units)
        .groupBy("in_left", "in_right", *units)
        .agg(
            *[
                exact_sum(comparison.value(s, amount_col), data_type).alias(s)
                for s in SIDES
            ]
        )
    )
    same_unit = F.col("left_unit").eqNullSafe(F.col("right_unit"))
    paired = comparison.is_paired
    movement = (
        F.when(paired & same_unit, "stayed").when(paired, "moved").otherwise("alone")
    )
    entries = [
        F.when(
            F.col(f"in_{s}"),
            make_struct(unit=F.col(f"{s}_unit"), side=s, fate=movement, value=F.col(s)),
        )
        for s in SIDES
    ]
    value = F.col("value")
    is_left = F.col("side") == "left"
    is_unmatched, is_moved, is_retained = (
        F.col("fate") == m for m in ("alone", "moved", "stayed")
    )
    bridge_components = {
        "left_amount": F.when(is_left, value),
        "left_only_amount": F.when(is_left & is_unmatched, value),
        "moved_out": F.when(is_left & is_moved, value),
        "changed_amount": F.when(is_retained, F.when(is_left, -value).otherwise(value)),
        "moved_in": F.when(~is_left & is_moved, value),
        "right_only_amount": F.when(~is_left & is_unmatched, value),
        "right_amount": F.when(~is_left, value),
    }
    return (
        unpivot(transitions_df, entries)
        .groupBy(F.col("unit").alias(unit_col))
        .agg(
            *[
                exact_sum(expr, data_type).alias(name)
                for name, expr in bridge_components.items()
            ]
        )
    )
