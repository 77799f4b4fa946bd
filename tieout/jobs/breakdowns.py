"""Break down the order-line comparison by segment, day, order, customer and currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.analysis.breakdowns import (
    bridge_totals,
    compute_daily_match_rates,
    roll_up_document_statuses,
    rank_owners_by_discrepancy,
    compute_segment_match_rates,
)
from tieout.jobs.backoffice import LINES, BackOffice


def match_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match rate by channel and currency, with subtotals and a grand total.

    Returns one row of status counts per group. ``grain`` identifies the grouping set (both columns,
    one of them, or the total), since channel and currency can themselves be null.
    """
    grouping_sets = {
        "both": ("channel", "currency"),
        "channel": ("channel",),
        "currency": ("currency",),
        "total": (),
    }
    return compute_segment_match_rates(
        BackOffice(spark, data_dir).compare(LINES), grouping_sets
    )


def daily_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and trailing seven-day match rates to show when drift began.

    Returns one row of status counts per ``order_day``. Lines with a null timestamp form a separate
    group, which has no ``trailing_rate``.
    """
    return compute_daily_match_rates(
        BackOffice(spark, data_dir).compare(LINES), "ordered_at", "order_day"
    )


def order_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up line statuses into a comparison status for each order.

    Returns one row per order with its lines' status counts. ``order_status`` is matching,
    values_differ, lines_differ, left_only or right_only.
    """
    comparison = BackOffice(spark, data_dir).compare(LINES)
    return roll_up_document_statuses(comparison, ["order_id"], "order_status")


def most_affected_customers(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Rank customers by total amount discrepancy to prioritize investigation.

    Returns one row per rank (``place``), with the customer's name, line count and exception count.
    ``amount_at_stake`` sums the absolute amount differences, without converting currencies.
    """
    backoffice = BackOffice(spark, data_dir)
    top_customers_df = rank_owners_by_discrepancy(
        backoffice.compare(LINES), "customer_id", "amount", limit
    )
    # Both broadcasts are bounded by ``limit`` rows.
    names_df = backoffice.table("crm_left").join(
        F.broadcast(top_customers_df), "customer_id", "left_semi"
    )
    return top_customers_df.join(F.broadcast(names_df), "customer_id", "left").select(
        "place",
        "customer_id",
        "full_name",
        F.col("key_count").alias("line_count"),
        "exception_count",
        "amount_at_stake",
    )


def amount_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each currency's difference in totals by missing, extra, moved and changed lines.

    Each row reconciles ``left_amount`` exactly to ``right_amount``. A line counts as moved if the
    replica records it under a different currency.
    """
    return bridge_totals(
        BackOffice(spark, data_dir).compare(LINES), "amount", "currency"
    )
