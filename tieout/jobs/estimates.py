"""Jobs that approximate order-line metrics at a fraction of the cost of exact results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.analysis.estimates import (
    estimate_distinct,
    estimate_gap_quantiles,
    estimate_match_rate,
    estimate_overlap,
    sketch_table,
)
from tieout.jobs.backoffice import LINES, BackOffice, resolve_output_dir
from tieout.plans.definition import SIDES
from tieout.session import parallel_map
from tieout.storage.exports import export


def approx_overlap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate key overlap and match rate from one small stored sketch per side.

    Each sketch can be built where its table is stored. Returns one row with the exact totals and
    estimates of ``union_keys``, ``matched_keys`` and ``exact_matches``. The error is typically
    within 1% of the total key count.
    """
    office = BackOffice(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)

    def export_sketch(side: str) -> DataFrame:
        sketch = sketch_table(office.table(f"lines_{side}"), LINES)
        return export(sketch, output_path, side)

    return estimate_overlap(*parallel_map(spark, export_sketch, SIDES))


def sampled_match_rate(
    spark: SparkSession, data_dir: str, sample_one_in: int = 20
) -> DataFrame:
    """Estimate the match rate and its margin of error by sampling one key in ``sample_one_in``.

    Returns one row with the sampled and matching key counts, ``estimated_rate``, and its ``margin``
    at 95% confidence.
    """
    sides = BackOffice(spark, data_dir).sides(LINES)
    return estimate_match_rate(*sides, LINES, sample_one_in, enforced_key=True)


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of amount differences to distinguish rounding from real errors.

    Returns one row per currency, with the exact mismatch count and maximum difference, and the
    approximate median, 90th and 99th percentiles.
    """
    quantiles = {"gap_p50": 0.5, "gap_p90": 0.9, "gap_p99": 0.99}
    comparison = BackOffice(spark, data_dir).compare(LINES)
    return estimate_gap_quantiles(comparison, "amount", ["currency"], quantiles)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and distinct values per side to detect cardinality loss or recoded columns.

    Returns one row per order-line column. Null counts are exact; distinct counts are approximate,
    typically within 1%.
    """
    return estimate_distinct(*BackOffice(spark, data_dir).sides(LINES))
