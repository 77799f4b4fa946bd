"""Jobs that produce statuses, counts, evidence and reports for the two tables with unique keys."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.jobs.backoffice import (
    CRM,
    DEFAULT_RUN_ID,
    LINES,
    BackOffice,
    resolve_output_dir,
)
from tieout.operators.pairing import compare
from tieout.plans.definition import ReportOptions
from tieout.reports.figures import dashboard_figures
from tieout.reports.selection import lowest_keys_per_sheet, sample_exceptions
from tieout.reports.writer import write_report
from tieout.runs.folders import run_folder
from tieout.storage.exports import export


def comparison_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the key, join the order lines and summarize the comparison in one row.

    Returns each side's row count, the counts of matching, different and unmatched keys,
    ``exact_match_rate`` and ``state``. Duplicate keys raise an error.
    """
    return compare(*BackOffice(spark, data_dir).sides(LINES), LINES).summary()


def crm_key_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's status and, for matched keys, the number of mismatched columns.

    ``key_status`` is matching, different, left_only or right_only. Padding, letter case, numeric
    differences of up to 0.0001 and the last-updated timestamp are ignored. ``changed_count`` is
    null for unmatched customers.
    """
    comparison = BackOffice(spark, data_dir).compare(CRM)
    changed_count = F.when(comparison.is_paired, comparison.changed_count())
    return comparison.key_status(changed_count=changed_count)


def changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mismatched row pairs for each customer column.

    Shows which columns are most affected. ``ordinal`` is the column's position in the source table.
    Columns with no mismatches are omitted.
    """
    return BackOffice(spark, data_dir).compare(CRM).changed_columns()


def keys_only_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that both sides contain the same order-line keys, reading only the key columns.

    Returns the same metrics as ``comparison_summary``, counting every key present on both sides as
    an exact match. Useful as a quick check for missing and extra rows.
    """
    left, right = BackOffice(spark, data_dir).sides(LINES)
    keys_only = replace(LINES, exclude_columns=tuple(left.columns))
    return compare(left, right, keys_only, enforced_key=True).summary()


def left_only_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full rows of order lines that are missing from the target.

    Rows are written to ``output_dir/left_only`` with the source schema, ready to be reloaded.
    """
    rows = BackOffice(spark, data_dir).compare(LINES).left_only()
    return export(rows, resolve_output_dir(spark, output_dir), "left_only")


def right_only_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full rows of customers found only in the target, including uncompared columns.

    Rows are written to ``output_dir/right_only`` with the target schema. NaN is stored as null.
    """
    rows = BackOffice(spark, data_dir).compare(CRM).right_only()
    return export(rows, resolve_output_dir(spark, output_dir), "right_only")


def numeric_column_differences(
    spark: SparkSession, data_dir: str, column: str = "balance"
) -> DataFrame:
    """Return both values for each customer whose balance differs by more than the tolerance.

    ``left_value`` and ``right_value`` are the raw values; a null on one side only is also a
    difference. Pass ``column`` to check another column; an uncompared column raises an error.
    """
    return BackOffice(spark, data_dir).compare(CRM).column_differences(column)


def text_column_differences(
    spark: SparkSession, data_dir: str, column: str = "full_name"
) -> DataFrame:
    """Return both values for each customer whose name differs after trimming and case folding.

    ``left_value`` and ``right_value`` are the raw values. Tabs, line breaks, inner spaces and
    accents are all significant.
    """
    return BackOffice(spark, data_dir).compare(CRM).column_differences(column)


def changed_cells_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all mismatched order-line cells as strings, partitioned by column name.

    Returns one row per line and ``column_name``, with ``left_value`` and ``right_value``. Unlike
    report evidence, it has no row limit. Each export overwrites ``output_dir/changed_cells``.
    """
    cells = BackOffice(spark, data_dir).compare(LINES).changed_cells()
    return export(
        cells, resolve_output_dir(spark, output_dir), "changed_cells", ["column_name"]
    )


def capped_evidence(
    spark: SparkSession, data_dir: str, detail_row_limit: int = 1000
) -> DataFrame:
    """Return the lowest order-line keys of each evidence sheet, with the sheet's total row count.

    There is one row per ``sheet_name`` and selected key, numbered by ``row_no``; ``total_rows`` is
    the count before the limit is applied. The selection is deterministic.
    """
    return lowest_keys_per_sheet(
        BackOffice(spark, data_dir).compare(LINES), detail_row_limit
    )


def evidence_sample(spark: SparkSession, data_dir: str, size: int = 25) -> DataFrame:
    """Draw a reproducible random sample of order-line exceptions, stratified by status and channel.

    The lowest keys are often the oldest rows, so a sample is more representative. Returns one row
    per sampled key, with its ``sample_no`` and the ``group_size`` of its stratum.
    """
    return sample_exceptions(
        BackOffice(spark, data_dir).compare(LINES), ["channel"], size
    )


def report_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str = DEFAULT_RUN_ID,
) -> DataFrame:
    """Write the order-line report and return its dashboard metrics as displayed.

    Returns seven rows, as on the HTML page: four for row coverage and three for exceptions, each
    with its ``label``, ``metric_value``, ``display`` text and the overall ``state``.
    """
    report_dir = (
        f"{resolve_output_dir(spark, output_dir)}/{run_folder(LINES.name, run_id)}"
    )
    report = write_report(BackOffice(spark, data_dir).compare(LINES), report_dir)
    return dashboard_figures(report.summary())


def report_evidence_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str = DEFAULT_RUN_ID,
    detail_row_limit: int = 100,
) -> DataFrame:
    """Write the customer report and return an index of its datasets.

    Returns one row per sheet, in report order, with its ``total_rows``, the ``written_rows`` found
    in its files, and whether it was ``truncated``.
    """
    definition = replace(CRM, report=ReportOptions(detail_row_limit))
    report_dir = (
        f"{resolve_output_dir(spark, output_dir)}/{run_folder(definition.name, run_id)}"
    )
    return write_report(
        BackOffice(spark, data_dir).compare(definition), report_dir
    ).index()
