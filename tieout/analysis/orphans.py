"""Check referential integrity between parent and child tables on both sides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.columns import all_of, named
from tieout.operators.keys import is_from_side, union_sides
from tieout.plans.definition import SIDES


def count_orphans(
    children: Sequence[DataFrame],
    parents: Sequence[DataFrame],
    foreign_key: Sequence[str],
) -> DataFrame:
    """Count child rows with no parent on the same side, per ``foreign_key`` value.

    ``children`` and ``parents`` are (left, right) pairs of tables. ``left_orphans`` and
    ``right_orphans`` count the orphaned rows, and ``broken_on`` is left, right or both. As in
    SQL, foreign keys containing a null are not checked.

    Child rows are pre-aggregated before being matched to parents, so a parent with most of the
    rows does not cause data skew.
    """
    key_cols = [named(name) for name in foreign_key]
    is_child = F.col("_tieout_is_child")
    combined_df = union_sides(
        *children, [*key_cols, F.lit(True).alias("_tieout_is_child")]
    ).union(union_sides(*parents, [*key_cols, F.lit(False)]))
    orphan_counts = []
    for side in SIDES:
        has_parent = F.bool_or(is_from_side(side) & ~is_child)
        orphan_count = F.when(has_parent, 0).otherwise(
            F.count_if(is_from_side(side) & is_child)
        )
        orphan_counts.append(orphan_count.alias(f"{side}_orphans"))
    left_orphaned = F.col("left_orphans") > 0
    right_orphaned = F.col("right_orphans") > 0
    broken_on = (
        F.when(left_orphaned & right_orphaned, "both")
        .when(left_orphaned, "left")
        .otherwise("right")
    )
    return (
        combined_df.filter(all_of(column.isNotNull() for column in key_cols))
        .groupBy(*key_cols)
        .agg(*orphan_counts)
        .filter(left_orphaned | right_orphaned)
        .withColumn("broken_on", broken_on)
    )
