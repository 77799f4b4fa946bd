"""Root cause analysis for mismatches in text, code and timestamp columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.distributed.joins import join_lookup
from tieout.frames import unpivot
from tieout.functions.columns import make_struct
from tieout.functions.text import (
    common_prefix_length,
    fold_case,
    strip_spaces,
    remove_whitespace,
)
from tieout.functions.times import DAY, HOUR, SECOND, epoch_micros, floor_to_multiple
from tieout.operators.comparison import Comparison
from tieout.plans.definition import SIDES
from tieout.storage.scratch import materialize


def classify_text_differences(
    comparison: Comparison, columns: Sequence[str]
) -> DataFrame:
    """Return one row per pair and text column whose raw values differ, ignoring comparison rules.

    ``cause`` is the least severe category that applies. ``first_difference`` is the 1-based
    position of the first differing code point.
    """
    diff_structs = [
        F.when(
            ~comparison.left(name).eqNullSafe(comparison.right(name)),
            make_struct(
                column_name=name,
                _left=comparison.left(name),
                _right=comparison.right(name),
            ),
        )
        for name in columns
    ]
    left, right = F.col("_left"), F.col("_right")
    cause = (
        F.when(left.isNull(), "missing_left")
        .when(right.isNull(), "missing_right")
        .when(strip_spaces(left) == strip_spaces(right), "padding")
        .when(
            fold_case(strip_spaces(left)) == fold_case(strip_spaces(right)),
            "letter_case",
        )
        .when(remove_whitespace(left) == remove_whitespace(right), "white_space")
        .when(left.startswith(right), "truncated")
        .otherwise("other")
    )
    detail_cols = {
        "cause": cause,
        "left_length": F.length(left),
        "right_length": F.length(right),
        "first_difference": common_prefix_length(left, right) + 1,
    }
    diffs_df = unpivot(comparison.paired(), diff_structs, keep=comparison.key)
    return diffs_df.withColumns(detail_cols).drop("_left", "_right")


def count_value_transitions(
    comparison: Comparison, columns: Sequence[str]
) -> DataFrame:
    """Count left-to-right value changes in code columns after text normalization.

    ``share_of_left_value`` is a transition's share of all pairs with the same left value. A share
    near 1 suggests a systematic remapping; a share near 0 suggests a few stale rows.
    """

    def build_transition(name: str) -> Column:
        left, right = (
            comparison.normalized(name, comparison.value(side, name)).cast("string")
            for side in SIDES
        )
        return make_struct(column_name=name, left_value=left, right_value=right)

    source_cols = ["column_name", "left_value"]
    counts_df = materialize(
        comparison.paired()
        .select(F.inline(F.array(*map(build_transition, columns))))
        .groupBy(*source_cols, "right_value")
        .agg(F.count("*").alias("pair_count"))
    )
    totals_df = counts_df.groupBy(*source_cols).agg(F.sum("pair_count").alias("total"))
    changed_df = counts_df.filter(~F.col("left_value").eqNullSafe(F.col("right_value")))
    return (
        join_lookup(changed_df, totals_df, source_cols, spread_by=["right_value"])
        .withColumn("share_of_left_value", F.col("pair_count") / F.col("total"))
        .drop("total")
    )


def classify_timestamp_differences(
    comparison: Comparison, column: str, group_by: Sequence[str]
) -> DataFrame:
    """Classify timezone-naive timestamp mismatches as precision loss, timezone shifts or other.

    Returns one row per left value of ``group_by``, ``cause`` and, for whole-hour shifts,
    ``offset_hours``, with the range of affected left timestamps.
    """
    left = F.col("left_micros")
    right = F.col("right_micros")
    cause = (
        F.when(left.isNull(), "missing_left")
        .when(right.isNull(), "missing_right")
        .when(right == floor_to_multiple(left, SECOND), "fraction_dropped")
        .when(right == floor_to_multiple(left, DAY), "time_dropped")
        .when((right - left) % HOUR == 0, "whole_hours")
        .otherwise("other")
    )
    offset_hours = F.call_function("div", right - left, F.lit(HOUR))
    return (
        comparison.paired()
        .filter(comparison.differs(column))
        .withColumns(
            {f"{s}_micros": epoch_micros(comparison.value(s, column)) for s in SIDES}
        )
        .withColumn("cause", cause)
        .groupBy(
            *[comparison.left(name).alias(name) for name in group_by],
            "cause",
            F.when(F.col("cause") == "whole_hours", offset_hours).alias("offset_hours"),
        )
        .agg(
            F.count("*").alias("pair_count"),
            F.min(comparison.left(column)).alias("first_at"),
            F.max(comparison.left(column)).alias("last_at"),
        )
    )
