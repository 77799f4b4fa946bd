"""End-to-end comparison jobs, from a registry entry or delivered extract to published results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.analysis.migration import (
    TimestampTruncation,
    CodeMapping,
    IdMapping,
    DecimalRounding,
    validate_migration,
)
from tieout.analysis.one_sided import find_renumbered_keys
from tieout.errors import DuplicateKeys
from tieout.frames import create_local_df
from tieout.jobs.backoffice import (
    CRM,
    DEFAULT_RUN_ID,
    EXTRACT_FORMAT,
    LINES,
    BackOffice,
    resolve_output_dir,
)
from tieout.operators.pairing import compare_despite_repeats
from tieout.operators.repeats import ambiguous_rows
from tieout.plans.definition import ComparisonDefinition
from tieout.plans.registry import Registry
from tieout.runs.dispatch import dispatch
from tieout.runs.folders import run_folder
from tieout.runs.overview import COMPARED, run_registry
from tieout.runs.run import ComparisonRun, RunSettings, run_comparison
from tieout.session import run_concurrently
from tieout.sources.extract import read_chunks, stage_extract
from tieout.sources.staging import normalize_nulls
from tieout.storage.exports import export
from tieout.storage.scratch import materialize


def run_named_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "crm_nightly",
    run_id: str = DEFAULT_RUN_ID,
) -> DataFrame:
    """Run one comparison from the registry, publish its report and return the summary.

    Stages both sources, validates the key, and writes the evidence, dashboard and manifest under
    ``output_dir``. Returns one row with the totals, exception counts, ``exact_match_rate``,
    ``state`` and ``run_folder``. Raises if the entry is unknown or invalid.
    """
    office = BackOffice(spark, data_dir)
    settings = RunSettings(office.catalog(), resolve_output_dir(spark, output_dir))
    report = run_comparison(name, run_id, office.registry(), settings)
    folder = F.lit(run_folder(name, run_id))
    return report.summary("comparison_name").withColumn("run_folder", folder)


def run_discovered_key_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str = DEFAULT_RUN_ID,
) -> DataFrame:
    """Run the order line comparison using the key from both databases' data dictionaries.

    The entry has no configured key, so both sources must declare the same key columns in the same
    order. This is checked before any rows are read. Publishes the report and returns its summary
    row with the discovered ``primary_key``.
    """
    office = BackOffice(spark, data_dir)
    settings = RunSettings(office.catalog(), resolve_output_dir(spark, output_dir))
    report = run_comparison("lines_nightly", run_id, office.registry(), settings)
    return report.summary("comparison_name", "primary_key")


def run_screened_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "crm_nightly",
    run_id: str = DEFAULT_RUN_ID,
) -> DataFrame:
    """Run one comparison from the registry without staging, prefiltering on row hashes.

    Only rows with different hashes are shuffled and compared in full, which is cheaper for wide
    tables. The published report and returned summary row are the same as for a standard run.
    """
    office = BackOffice(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    settings = RunSettings(office.catalog(), folder, stage_sources=False, screen=True)
    return run_comparison(name, run_id, office.registry(), settings).summary(
        "comparison_name"
    )


def run_unsafe_key_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str = DEFAULT_RUN_ID,
) -> DataFrame:
    """Run the ledger comparison, reporting duplicate key errors instead of raising them.

    A rejected run publishes nothing and keeps both staged views for debugging. Returns one row with
    the ``outcome``, each side's row and duplicate key counts, whether the report and workspace
    exist afterwards, and a ``message`` naming the side with duplicates.
    """
    office = BackOffice(spark, data_dir)
    settings = RunSettings(office.catalog(), resolve_output_dir(spark, output_dir))
    run = ComparisonRun(office.registry().load("ledger_close"), run_id, settings)
    try:
        metrics = run.execute().figures
        outcome, message = COMPARED, None
        counts = (metrics["left_total"], metrics["right_total"], 0, 0)
    except DuplicateKeys as error:
        outcome, message = error.outcome, str(error)
        left, right = error.census
        counts = (left.rows, right.rows, left.repeated_keys, right.repeated_keys)
    output_flags = (run.is_published(), run.workspace.exists())
    return create_local_df(
        spark,
        [(run.definition.name, outcome, *counts, *output_flags, message)],
        """comparison_name string, outcome string, left_rows bigint, right_rows bigint,
        left_repeated_keys bigint, right_repeated_keys bigint, reports_written boolean,
        workspace_kept boolean, message string""",
    )


def run_whole_registry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str = DEFAULT_RUN_ID,
    registry_file: str | None = None,
) -> DataFrame:
    """Run every registry entry and return a summary of completed and rejected runs.

    One row per entry: its ``outcome`` and, if it was compared, its status counts and ``state``.
    Each entry publishes its own report, and a failed entry does not stop the others. A YAML
    ``registry_file`` overrides the registry table. Staging is skipped because many entries share
    the same immutable snapshots.
    """
    office = BackOffice(spark, data_dir)
    settings = RunSettings(
        office.catalog(), resolve_output_dir(spark, output_dir), stage_sources=False
    )
    registry = (
        Registry.from_file(spark, registry_file) if registry_file else office.registry()
    )
    return run_registry(registry, run_id, settings).drop("message")


def run_request_dispatch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Queue valid run requests with a sanitized run folder and quarantine invalid ones.

    One row per request, deduplicated across redeliveries. The ``decision`` is accepted, no_name,
    bad_name, unknown_name or bad_run_id. An accepted request also has its ``run_folder`` and its
    ``attempt`` number among the requests for that folder.
    """
    office = BackOffice(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    decisions = dispatch(office.table("run_requests"), office.registry(), folder)
    return decisions.select(
        "request_id", "comparison_name", "decision", "run_folder", "attempt"
    )


def run_extract_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str = DEFAULT_RUN_ID,
) -> DataFrame:
    """Reconcile the text extract against the source table and return a status per customer.

    A customer with multiple extract records is marked ambiguous, and those records are quarantined,
    as are malformed ones. Each row has the number of ``extract_records``, the ``key_status`` and,
    where values differ, the ``changed_columns``. The statuses and their counts are written to the
    run folder.
    """
    office = BackOffice(spark, data_dir)
    folder = (
        f"{resolve_output_dir(spark, output_dir)}/{run_folder('crm_extract', run_id)}"
    )
    records = stage_extract(
        read_chunks(spark, office.path("crm_extract")), EXTRACT_FORMAT, folder
    ).records
    # The extract cannot distinguish empty strings from null, so normalize the source to match.
    source = normalize_nulls(
        office.table("crm_left").select(EXTRACT_FORMAT.schema.names), empty_text=True
    )
    key = CRM.primary_key
    comparison = compare_despite_repeats(
        source, records, ComparisonDefinition(primary_key=key)
    )
    key_statuses = comparison.key_status(
        extract_records=F.col("right_rows"), changed_columns=comparison.changed_names()
    )
    statuses = export(key_statuses, folder, "statuses")
    counts = statuses.groupBy("key_status").count()
    duplicates = ambiguous_rows(records, statuses, key, count="extract_records")
    run_concurrently(
        spark,
        lambda: export(counts, folder, "status_counts"),
        lambda: export(duplicates, folder, "quarantine_ambiguous"),
    )
    return statuses.select(*key, "extract_records", "key_status", "changed_columns")


def run_migration_acceptance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str = DEFAULT_RUN_ID,
) -> DataFrame:
    """Validate the order line migration, separating expected conversions from other differences.

    The migration renumbered customers, mapped CANCELLED to VOID, rounded amounts to cents and
    truncated timestamps to seconds. Returns one row per exception with its ``explained_columns``
    and ``open_columns``; ``key_status`` is explained if no columns remain open. Writes the id
    mapping, the remaining evidence and a per-column summary to the run folder.
    """
    office = BackOffice(spark, data_dir)
    renumbered_keys = find_renumbered_keys(
        office.compare(CRM), ("full_name", "opened_on")
    )
    id_mapping = materialize(
        renumbered_keys.select("customer_id", "new_customer_id").dropna()
    )
    conversions = {
        "customer_id": IdMapping(id_mapping),
        "line_status": CodeMapping({"CANCELLED": "VOID"}),
        "amount": DecimalRounding(places=2),
        "ordered_at": TimestampTruncation(),
    }
    acceptance = validate_migration(office.compare(LINES), conversions)
    acceptance.write(
        f"{resolve_output_dir(spark, output_dir)}/{run_folder('lines_migration', run_id)}"
    )
    return acceptance.key_status()
