"""Data profiling and what-if analysis jobs for tuning comparison rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tieout.analysis.profiles import compute_ks_distance, profile_text_columns
from tieout.analysis.tuning import (
    compute_exclusion_impact,
    count_differences_by_text_rule,
    count_differences_by_tolerance,
)
from tieout.jobs.backoffice import CRM, LINES, BackOffice


def column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both customer tables' text columns: nulls, padding, distinct values and sizes.

    One row per side and column, with exact statistics. A shorter ``max_length`` in the replica
    suggests truncation, and a higher null count suggests data loss.
    """
    return profile_text_columns(*BackOffice(spark, data_dir).sides(CRM))


def amount_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between the two sides' line amounts per currency.

    ``max_share_gap`` ranges from 0 (identical distributions) to 1. No join key is required, and a
    rescaled currency shows up as a large distance.
    """
    return compute_ks_distance(
        *BackOffice(spark, data_dir).sides(LINES), ["currency"], "amount"
    )


def text_rule_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count differences per customer text column for all four trim and case combinations.

    One row per column, ``trim_strings`` and ``case_sensitive``. If a setting removes most of a
    column's ``difference_count``, the replica is reformatting that column.
    """
    columns = ("full_name", "email", "phone", "country", "account_status", "notes")
    return count_differences_by_text_rule(
        BackOffice(spark, data_dir).compare(CRM), columns
    )


def tolerance_sweep(
    spark: SparkSession,
    data_dir: str,
    tolerances: Sequence[float | None] = (None, 0, 0.0001, 0.01, 1, 100),
) -> DataFrame:
    """Count differences per numeric customer column at each tolerance.

    One row per column and ``tolerance_label``. The tolerance at which ``difference_count`` levels
    off separates rounding noise from real errors.
    """
    columns = ("credit_limit", "balance", "risk_score")
    return count_differences_by_tolerance(
        BackOffice(spark, data_dir).compare(CRM), columns, tolerances
    )


def exclusion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how excluding each customer column would affect the match rate.

    One row per shared column, with its ``difference_count``, the number of row pairs that differ
    only in that column (``sole_count``) and the ``rate_if_excluded``.
    """
    return compute_exclusion_impact(
        BackOffice(spark, data_dir).compare(replace(CRM, exclude_columns=()))
    )
