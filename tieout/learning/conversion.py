"""Linear regression on mismatched amounts to detect systematic conversion errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators.comparison import Comparison


def fit_linear_conversions(
    comparison: Comparison, column: str, group_by: Sequence[str]
) -> DataFrame:
    """Fit a least-squares regression of right on left values over each group's mismatched pairs.

    Pairs are grouped by the left side's ``group_by`` values. A ``slope`` of 100 or -1 with
    ``r_squared`` near 1 indicates a unit or sign error, and a nonzero ``intercept`` indicates a
    surcharge. The fit is null where the amounts are constant. It is computed from moments that
    support partial aggregation, so Spark never has to collect a group's pairs.
    """
    left = comparison.left(column)
    right = comparison.right(column)
    left_varies, right_varies = (F.min(side) < F.max(side) for side in (left, right))
    covariance = F.covar_pop(left, right)
    slope = F.when(left_varies, F.try_divide(covariance, F.var_pop(left)))
    r_squared = F.when(right_varies, slope * F.try_divide(covariance, F.var_pop(right)))
    return (
        comparison.paired()
        .filter(left != right)
        .groupBy([comparison.left(name).alias(name) for name in group_by])
        .agg(
            F.count("*").alias("pair_count"),
            slope.alias("slope"),
            (F.avg(right.cast("double")) - slope * F.avg(left.cast("double"))).alias(
                "intercept"
            ),
            F.when(r_squared > 1, 1.0).otherwise(r_squared).alias("r_squared"),
        )
    )
