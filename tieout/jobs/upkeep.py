"""Maintenance jobs that repair the replica and process both sides' change feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.feeds.history import backfill, compute_exception_ages, match_first_replays
from tieout.feeds.incremental import (
    StagedCopies,
    split_by_capture_time,
    compare_incrementally,
)
from tieout.jobs.backoffice import (
    CRM,
    DEFAULT_RUN_ID,
    LINES,
    REPLAY_MATCH_COLUMNS,
    BackOffice,
    resolve_output_dir,
)
from tieout.operators.repair import ACTION, KEPT, repair
from tieout.runs.folders import run_folder
from tieout.storage.table import StoredTable


def repair_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair a stored replica of the order lines to match the source table, and return it.

    The inserts, updates and deletes are written to ``change_sets`` and merged into ``copy`` in one
    step. Each returned line has its ``repair_action``: inserted, updated or kept. The job fails
    unless a post-repair comparison reports MATCH.
    """
    source, replica_snapshot = BackOffice(spark, data_dir).sides(LINES)
    folder = resolve_output_dir(spark, output_dir)
    replica = StoredTable(spark, f"{folder}/copy", LINES.primary_key)
    if not replica.exists():
        replica.replace(replica_snapshot.withColumn(ACTION, F.lit(KEPT)))
    return repair(source, replica, LINES, f"{folder}/change_sets", enforced_key=True)


def apply_change_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the change feed into both staged customer tables in batches.

    Returns the current rows on each ``side`` with their ``last_change_id``. The merge is idempotent
    and handles late and duplicate changes, so a batch can safely be reapplied.
    """
    office = BackOffice(spark, data_dir)
    copies = StagedCopies(
        office.replicated_customers(), resolve_output_dir(spark, output_dir)
    ).load()
    for batch in split_by_capture_time(office.table("crm_feed"), batches):
        copies.apply(batch)
    return copies.rows()


def incremental_recompare(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str = DEFAULT_RUN_ID,
) -> DataFrame:
    """Update the stored customer statuses and classify exceptions as new, resolved or open.

    The first call stores a full comparison; after that, only customers in the feed are compared.
    One row per customer that is or was an exception, with ``old_status``, ``new_status`` and
    ``turnover``. ``old_status`` is the status when ``run_id`` first started, so a retry returns
    the same rows and a new run id returns the status changes since the last run.
    """
    office = BackOffice(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    key = CRM.primary_key
    statuses = StoredTable(spark, f"{folder}/statuses", key)
    old_statuses = StoredTable(spark, f"{folder}/{run_folder('replaced', run_id)}", key)
    return compare_incrementally(
        office.replicated_customers(), office.table("crm_feed"), statuses, old_statuses
    )


def scheduled_run_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Backfill one customer comparison per day of the feed into a history table.

    One row per ``run_day``, with the status counts and match rate at the end of that day. If
    ``days`` is given, only the rows for those days are overwritten.
    """
    office = BackOffice(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    return backfill(
        office.replicated_customers(), office.table("crm_feed"), folder, days
    )


def exception_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each open exception began, to distinguish replication lag from persistent errors.

    One row per customer that is an exception at the end of the feed. ``open_since`` is null if the
    exception was already present in the snapshots and was never resolved.
    """
    office = BackOffice(spark, data_dir)
    return compute_exception_ages(
        office.replicated_customers(), office.table("crm_feed")
    )


def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each change's replication lag and check that the replicated payload matches.

    One row per change to the source table, with its first replay on the replica, ``lag_seconds``
    and ``intact``. These are null for a change that was never replayed.
    """
    feed = BackOffice(spark, data_dir).table("crm_feed")
    replays = match_first_replays(
        feed, REPLAY_MATCH_COLUMNS, payload=("full_name", "account_status")
    )
    return replays.select(
        "change_id", "customer_id", "replay_change_id", "lag_seconds", "intact"
    )
