"""Streaming checks that process a table's files as they arrive.

Each job processes all available files and then stops. Rerunning it with the same ``output_dir``
reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs.backoffice import (
    EXTRACT_FORMAT,
    LEDGER_DEFINITION,
    LINES,
    REPLAY_MATCH_COLUMNS,
    BackOffice,
    resolve_output_dir,
)
from tieout.sources.extract import CHUNK_SCHEMA
from tieout.streaming.loads import ChunkStager, LoadValidator, DuplicateKeyMonitor
from tieout.streaming.monitor import read_file_stream
from tieout.streaming.replication import (
    HourlyChangeCounter,
    ReplayAlerts,
    StatusTracker,
)

# Read schema for each streamed table.
SCHEMAS = {
    "crm_extract": CHUNK_SCHEMA,
    "crm_feed": """change_id bigint, side string, customer_id bigint, op string,
        changed_at timestamp_ntz, captured_at timestamp_ntz, full_name string,
        account_status string, balance decimal(18,6)""",
    "lines_right": """order_id bigint, line_number bigint, customer_id bigint, sku string,
        quantity int, amount decimal(16,4), currency string, channel string, line_status string,
        ordered_at timestamp_ntz""",
    "ledger_right": "book string, doc_no bigint, posted_at timestamp_ntz",
}


def stream_extract_chunks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage extract chunks as they arrive and report each chunk's completeness.

    One row per chunk: whether its header was received, the staged and rejected record counts, and
    the number of lines still missing.
    """
    stager = ChunkStager(spark, resolve_output_dir(spark, output_dir), EXTRACT_FORMAT)
    return stager.catch_up(_read_table_stream(spark, data_dir, "crm_extract"))


def stream_load_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate order lines against the source table while the replica is still loading.

    One row per loaded line that is right-only or different, with its ``changed_columns``. Lines
    that have not arrived yet are not reported.
    """
    source = BackOffice(spark, data_dir).table("lines_left")
    validator = LoadValidator(source, resolve_output_dir(spark, output_dir), LINES)
    return validator.catch_up(_read_table_stream(spark, data_dir, "lines_right"))


def stream_duplicate_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect duplicate posting keys while the replica's ledger view is still loading.

    One row per key with two or more rows, regardless of when they arrived, with its ``row_count``
    and its first and last posting time.
    """
    folder = resolve_output_dir(spark, output_dir)
    monitor = DuplicateKeyMonitor(
        spark, folder, LEDGER_DEFINITION.primary_key, "posted_at"
    )
    return monitor.catch_up(_read_table_stream(spark, data_dir, "ledger_right"))


def stream_key_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each customer's status as changes from both databases stream in.

    One row per customer present on either side, with ``key_status`` and ``last_changed_at``. The
    latest change takes precedence, regardless of arrival order.
    """
    customers = BackOffice(spark, data_dir).replicated_customers()
    tracker = StatusTracker(customers, resolve_output_dir(spark, output_dir))
    return tracker.catch_up(_read_table_stream(spark, data_dir, "crm_feed"))


def stream_unreplicated_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seconds: int = 900,
) -> DataFrame:
    """Alert on each change that the replica has not replayed within ``seconds``.

    One row per open alert. The deadline uses commit time rather than arrival time, so an alert is
    retracted if a replay that was committed on time arrives late.
    """
    monitor = ReplayAlerts(
        spark, resolve_output_dir(spark, output_dir), REPLAY_MATCH_COLUMNS, seconds
    )
    alerts = monitor.catch_up(_read_table_stream(spark, data_dir, "crm_feed"))
    return alerts.select("change_id", "customer_id", "op", "changed_at")


def stream_hourly_change_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the number of changes committed per hour in both databases.

    One row per ``hour_start`` and op, with both sides' counts and the replica's ``shortfall``.
    Late-arriving changes are counted in the hour they were committed.
    """
    counter = HourlyChangeCounter(spark, resolve_output_dir(spark, output_dir))
    return counter.catch_up(_read_table_stream(spark, data_dir, "crm_feed"))


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_file_stream(
        spark, BackOffice(spark, data_dir).path(table), SCHEMAS[table]
    )
