"""Profile the two sides without joining their rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tieout.distributed.ordering import add_running_aggregates, sum_measure
from tieout.frames import create_local_df, union_all
from tieout.functions.columns import named, make_struct
from tieout.functions.text import is_padded
from tieout.operators.keys import row_counts, union_sides
from tieout.plans.definition import SIDES


def profile_text_columns(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row per side and text column with its null, empty and padded counts, exact
    distinct count, maximum length in code points and total size in bytes.

    Values are pre-aggregated, so each distinct value is shuffled and measured once.
    """
    unpivoted_dfs, placeholder_rows = [], []
    for side, df in zip(SIDES, (left, right)):
        text_cols = [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]
        structs = [
            make_struct(side=side, column_name=n, value=named(n), weight=1)
            for n in text_cols
        ]
        unpivoted_dfs += [df.select(F.inline(F.array(*structs)))] if text_cols else []
        placeholder_rows += [(side, name, None, 0) for name in text_cols]
    # Add a zero-weight placeholder row per column so that it appears even when the table is empty.
    schema = "side string, column_name string, value string, weight int"
    unpivoted_dfs.append(create_local_df(left.sparkSession, placeholder_rows, schema))

    value, frequency = F.col("value"), F.col("times")
    predicates = {
        "null": value.isNull(),
        "empty": value == "",
        "padded": is_padded(value),
    }
    return (
        union_all(unpivoted_dfs)
        .groupBy("side", "column_name", "value")
        .agg(F.sum("weight").alias("times"))
        .groupBy("side", "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            *[
                F.sum(F.when(v, frequency).otherwise(0)).alias(f"{k}_count")
                for k, v in predicates.items()
            ],
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            F.coalesce(F.sum(F.octet_length(value) * frequency), F.lit(0)).alias(
                "total_bytes"
            ),
        )
    )


def compute_ks_distance(
    left: DataFrame, right: DataFrame, group_by: Sequence[str], column: str
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov distance per group present on both sides:
    the maximum difference between the empirical CDFs of the column's non-null values.
    """
    columns = [*map(named, group_by), named(column)]
    non_null_df = union_sides(left, right, columns).filter(named(column).isNotNull())
    cumulative_df = add_running_aggregates(
        non_null_df.groupBy(*columns).agg(*row_counts()),
        group_by,
        [named(column)],
        **{side: sum_measure(F.col(f"{side}_rows")) for side in SIDES},
    )
    left_cdf, right_cdf = (
        (F.col(f"{side}_before") + F.col(f"{side}_rows")) / F.col(f"{side}_total")
        for side in SIDES
    )
    return (
        cumulative_df.filter(F.least("left_total", "right_total") > 0)
        .groupBy(*map(named, group_by))
        .agg(
            *[F.sum(f"{side}_rows").alias(f"{side}_rows") for side in SIDES],
            F.max(F.abs(left_cdf - right_cdf)).alias("max_share_gap"),
        )
    )
