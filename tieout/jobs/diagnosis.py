"""Jobs that diagnose value mismatches and missing rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.analysis.causes import (
    classify_text_differences,
    classify_timestamp_differences,
    count_value_transitions,
)
from tieout.analysis.hierarchy import find_root_differences
from tieout.analysis.one_sided import (
    find_renumbered_keys,
    cluster_unmatched_keys,
    find_unmatched_key_ranges,
    trace_missing_rows,
)
from tieout.analysis.orphans import count_orphans
from tieout.analysis.tuning import find_difference_patterns
from tieout.jobs.backoffice import CRM, EXTRACT_FORMAT, LINES, BackOffice
from tieout.operators.alignment import compare_three_way
from tieout.operators.ranges import find_mismatched_ranges
from tieout.operators.repeats import filter_unique_keys
from tieout.sources.extract import deduplicate_lines, read_chunks
from tieout.sources.staging import normalize_nulls


def change_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of customer columns that change together, which suggests a common cause.

    Returns one row per ``pattern``, with its ``pair_count``, its ``share`` of the mismatched
    customers, and an example customer id.
    """
    return find_difference_patterns(
        BackOffice(spark, data_dir).compare(CRM), "example_customer_id"
    )


def text_difference_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each difference in the customer free-text columns and locate where it starts.

    Returns one row per customer and column whose values are not identical, with both lengths and
    the ``first_difference`` position. ``cause`` is missing_left, missing_right, padding,
    letter_case, white_space, truncated or other.
    """
    comparison = BackOffice(spark, data_dir).compare(CRM)
    return classify_text_differences(
        comparison, ("full_name", "email", "phone", "notes")
    )


def code_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source-to-target transitions of order-line codes to detect recoding and stale values.

    Returns one row per column, ``left_value`` and ``right_value``, with its ``pair_count`` and its
    share of the lines that have that left value.
    """
    comparison = BackOffice(spark, data_dir).compare(LINES)
    return count_value_transitions(comparison, ("currency", "channel", "line_status"))


def timestamp_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify order timestamp differences as time zone shifts, precision loss or real changes.

    Returns one row per channel, ``cause`` and, for a shift, ``offset_hours``. ``first_at`` and
    ``last_at`` bound the affected period.
    """
    return classify_timestamp_differences(
        BackOffice(spark, data_dir).compare(LINES), "ordered_at", ["channel"]
    )


def three_way_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare customer values across source, target and extract to identify which one differs.

    Returns one row per customer and column on which the three do not all agree. ``odd_source`` is
    left, right, extract or all.
    """
    office = BackOffice(spark, data_dir)
    lines = deduplicate_lines(read_chunks(spark, office.path("crm_extract")))
    # The extract cannot distinguish empty strings from nulls, so normalize the tables to match.
    left, right = (normalize_nulls(df, empty_text=True) for df in office.sides(CRM))
    extract = filter_unique_keys(
        EXTRACT_FORMAT.accepted(EXTRACT_FORMAT.parse(lines)), CRM.primary_key
    )
    columns = [
        name for name in EXTRACT_FORMAT.schema.names if name not in CRM.primary_key
    ]
    return compare_three_way(
        {"left": left, "right": right, "extract": extract}, CRM.primary_key, columns
    )


def missing_key_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unmatched order lines into contiguous key ranges to find missing chunks to reload.

    Returns one row per range, with its first and last key, ``key_status`` and ``key_count``.
    """
    return find_unmatched_key_ranges(
        *BackOffice(spark, data_dir).sides(LINES), LINES.primary_key
    )


def narrow_mismatch_ranges(
    spark: SparkSession, data_dir: str, widths: Sequence[int] = (65536, 4096, 256, 16)
) -> DataFrame:
    """Find mismatched order id ranges at decreasing widths, without joining the tables.

    Returns one row per ``range_width`` and ``range_start`` that contains an exception, with the row
    count on each side. Only these ranges need to be re-extracted.
    """
    sides = BackOffice(spark, data_dir).sides(LINES)
    return find_mismatched_ranges(*sides, LINES, widths)


def renumbered_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each customer missing from the target exists there under another id.

    Customers are matched on name and opening date. ``verdict`` is lost, ambiguous or renumbered;
    for a renumbered customer, ``new_customer_id`` is its id in the target.
    """
    return find_renumbered_keys(
        BackOffice(spark, data_dir).compare(CRM), ("full_name", "opened_on")
    )


def missing_lines_by_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each order line missing from the target to its parent order or customer.

    ``cause`` is order_incomplete if the target has other lines of the order, customer_missing if
    the customer is also missing from the target, customer_unknown if the customer is not in the
    source master table, and otherwise order_missing.
    """
    office = BackOffice(spark, data_dir)
    missing_lines = trace_missing_rows(
        *office.sides(LINES),
        key=LINES.primary_key,
        document=["order_id"],
        owner="customer_id",
        owners=office.compare(CRM),
    )
    cause = (
        F.when(F.col("document_arrived"), "order_incomplete")
        .when(~F.col("owner_in_left"), "customer_unknown")
        .when(~F.col("owner_in_right"), "customer_missing")
        .otherwise("order_missing")
    )
    return missing_lines.select(*LINES.primary_key, "customer_id", cause.alias("cause"))


def orphaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines that reference a customer missing from the same side's master table.

    Returns one row per customer id, with the orphan count on each side. If ``broken_on`` is right,
    copying broke referential integrity; if it is both, the problem is in the source system.
    """
    office = BackOffice(spark, data_dir)
    return count_orphans(office.sides(LINES), office.sides(CRM), CRM.primary_key)


def hierarchy_root_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose hierarchy root or depth differs between source and target.

    Returns the root and depth on both sides. ``inherited`` flags customers whose own parent id
    matches, meaning that the difference comes from an ancestor.
    """
    return find_root_differences(
        *BackOffice(spark, data_dir).sides(CRM), "customer_id", "parent_id"
    )


def linked_exception_groups(
    spark: SparkSession, data_dir: str, placeholder_threshold: int = 20
) -> DataFrame:
    """Cluster unmatched customers with those sharing contact details to reveal merges and splits.

    Returns one row per unmatched customer, with the ``group_id``, ``group_size`` and
    ``paired_members`` of its connected component, linked by shared emails and phone numbers. A
    value shared by more than ``placeholder_threshold`` customers is ignored as a placeholder.
    """
    comparison = BackOffice(spark, data_dir).compare(CRM)
    return cluster_unmatched_keys(comparison, ("email", "phone"), placeholder_threshold)
