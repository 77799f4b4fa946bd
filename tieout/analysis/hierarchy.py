"""Compare parent-child hierarchies between the two sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.distributed.graphs import find_roots
from tieout.functions.columns import named
from tieout.plans.definition import SIDES
from tieout.session import run_concurrently


def find_root_differences(
    left: DataFrame, right: DataFrame, key_col: str, parent_col: str
) -> DataFrame:
    """Return the keys present on both sides whose root or depth differs.

    Root and depth are null if the path reaches a cycle. ``inherited`` is true if the direct parent
    is the same on both sides, meaning an ancestor causes the difference. The key must be unique.
    """

    def resolve_roots(side: str, df: DataFrame) -> DataFrame:
        roots_df = find_roots(
            df.select(named(key_col).alias("node"), named(parent_col).alias("parent"))
        )
        return roots_df.toDF("id", f"{side}_parent", f"{side}_root", f"{side}_depth")

    left_roots_df, right_roots_df = run_concurrently(
        left.sparkSession,
        lambda: resolve_roots("left", left),
        lambda: resolve_roots("right", right),
    )
    same_parent, same_root, same_depth = (
        F.col(f"left_{field}").eqNullSafe(F.col(f"right_{field}"))
        for field in ("parent", "root", "depth")
    )
    output_cols = [f"{side}_{field}" for field in ("root", "depth") for side in SIDES]
    return (
        left_roots_df.join(right_roots_df, "id")
        .filter(~(same_root & same_depth))
        .select(
            F.col("id").alias(key_col), *output_cols, same_parent.alias("inherited")
        )
    )
