"""Jobs that reconcile the ledger posting views, whose business key is non-unique and nullable."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.analysis.key_search import find_minimal_unique_keys
from tieout.analysis.one_sided import find_renumbered_keys
from tieout.jobs.backoffice import LEDGER_DEFINITION, BackOffice, resolve_output_dir
from tieout.operators.alignment import compare_dates_with_text
from tieout.operators.keys import repeated_keys
from tieout.operators.pairing import compare_despite_repeats
from tieout.operators.repeats import (
    ambiguous_rows,
    compare_latest_versions,
    compare_totals,
    content_differences,
)
from tieout.plans.definition import SIDES, Rules
from tieout.session import parallel_map
from tieout.storage.exports import export

KEY = LEDGER_DEFINITION.primary_key
# Columns that distinguish postings with the same key.
CONTENT_COLUMNS = ("version_no", "account_code", "amount", "posted_at")
# Formats used for value dates in the target.
DATE_FORMATS = ("yyyy-MM-dd", "dd.MM.yyyy", "yyyyMMdd")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys on each side, distinguishing double loads from conflicting versions.

    Returns one row per side and key, with its ``row_count`` and its row count on the other side. A
    ``variant_count`` of 1 means that all its rows contain the same posting. An empty result means
    that the key is unique.
    """
    return repeated_keys(
        *BackOffice(spark, data_dir).sides(LEDGER_DEFINITION), KEY, CONTENT_COLUMNS
    )


def nullable_key_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each key's status, quarantining rows with duplicate keys so the rest can be compared.

    Key matching is null-safe. There is one row per key, with its row count on each side. A key
    duplicated on either side is ambiguous. ``aligned_view_comparison`` handles the value date.
    """
    sides = dict(zip(SIDES, BackOffice(spark, data_dir).sides(LEDGER_DEFINITION)))
    output_path = resolve_output_dir(spark, output_dir)
    definition = replace(LEDGER_DEFINITION, exclude_columns=("value_date",))
    counts = {f"{side}_rows": F.col(f"{side}_rows") for side in SIDES}
    statuses = compare_despite_repeats(*sides.values(), definition).key_status(**counts)
    exported_statuses = export(statuses, output_path, "statuses")

    def quarantine(side: str) -> None:
        rows = ambiguous_rows(sides[side], exported_statuses, KEY, count=f"{side}_rows")
        export(rows.withColumn("side", F.lit(side)), output_path, f"quarantine_{side}")

    parallel_map(spark, quarantine, SIDES)
    return exported_statuses.select(*KEY, *counts, "key_status")


def typed_column_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatched cells in numeric, timestamp, binary, array and struct columns.

    Returns one row per key and ``column_name``, for keys with exactly one row on each side. Numeric
    columns use a tolerance of 0.0001; all others must match exactly.
    """
    columns = [
        "amount",
        "fx_rate",
        "control_no",
        "posted_at",
        "receipt",
        "tag_list",
        "origin",
    ]
    sides = BackOffice(spark, data_dir).sides(LEDGER_DEFINITION)
    left, right = (df.select(*KEY, *columns) for df in sides)
    definition = replace(LEDGER_DEFINITION, rules=Rules(numeric_tolerance=0.0001))
    return compare_despite_repeats(left, right, definition).changed_cells(
        with_values=False
    )


def aligned_view_comparison(
    spark: SparkSession, data_dir: str, layouts: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Compare the postings' value dates, which the target stores as strings.

    Returns one row per pair whose dates differ or whose string matches no format in ``layouts``,
    with both dates, the raw string and a ``finding``. If ``layouts`` is empty, raises an error that
    names the column.
    """
    sides = BackOffice(spark, data_dir).sides(LEDGER_DEFINITION)
    return compare_dates_with_text(*sides, KEY, "value_date", layouts)


def latest_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's status, comparing only the latest version of its posting.

    Corrections reuse a key with a higher version. The latest account code and amount are compared;
    if the latest rows on one side conflict, the key is ambiguous.
    """
    return compare_latest_versions(
        *BackOffice(spark, data_dir).sides(LEDGER_DEFINITION),
        KEY,
        version=("version_no", "posted_at"),
        content=("account_code", "amount"),
    )


def keyless_row_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings whose occurrence counts differ between the sides, without using a join key.

    Returns one row per distinct posting, with ``left_rows`` and ``right_rows``. A modified posting
    appears as two rows, one for each side's values.
    """
    return content_differences(
        *BackOffice(spark, data_dir).sides(LEDGER_DEFINITION), (*KEY, *CONTENT_COLUMNS)
    )


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and amounts per book, account and month, with a one-cent tolerance.

    This is the fallback check when rows cannot be matched. Returns one row per group, with both
    sides' counts and exact sums, the ``amount_gap`` and a ``group_status``.
    """
    month = F.trunc(F.col("posted_at").cast("date"), "month").alias("posting_month")
    group_columns = [F.col("book"), F.col("account_code"), month]
    sides = BackOffice(spark, data_dir).sides(LEDGER_DEFINITION)
    return compare_totals(*sides, group_columns, "amount", tolerance=0.01)


def respelled_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings that are unmatched only because ``book`` differs in padding or letter case.

    Keys are matched on raw values, so such a posting counts as both left-only and right-only.
    Returns one row per left-only key with a candidate match; ``right_book`` is the target's value,
    or null if the match is ambiguous.
    """
    left, right = (
        df.select(*KEY) for df in BackOffice(spark, data_dir).sides(LEDGER_DEFINITION)
    )
    missing_keys = find_renumbered_keys(
        compare_despite_repeats(left, right, LEDGER_DEFINITION), identity=KEY
    )
    keys_with_candidates = missing_keys.filter(F.col("candidate_count") > 0)
    return keys_with_candidates.select(
        *KEY, "candidate_count", F.col("new_book").alias("right_book")
    )


def minimal_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate keys: minimal column sets that are unique on both sides.

    Returns one row per set of ``key_columns``. A higher ``shared_keys`` means that the set would
    match more rows. Duplicate loads of the same row are ignored when checking uniqueness.
    """
    candidate_columns = (
        *KEY,
        "version_no",
        "account_code",
        "amount",
        "control_no",
        "posted_at",
    )
    return find_minimal_unique_keys(
        *BackOffice(spark, data_dir).sides(LEDGER_DEFINITION), candidate_columns
    )
