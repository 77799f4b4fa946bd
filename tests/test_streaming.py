"""Streaming results are independent of arrival order, batch boundaries and restarts."""

from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_rows_equal, get_executed_plan, make_df
from tieout.jobs import preparation_sql, streams, streams_sql
from tieout.storage.exports import IncrementalExport
from tieout.storage.table import StoredTable
from tieout.streaming.loads import DuplicateKeyMonitor
from tieout.streaming.monitor import Monitor, read_file_stream, without_nearby_copies
from tieout.streaming.replication import ReplayAlerts

STREAM_SOURCE_TABLES = {
    "stream_extract_chunks": "crm_extract",
    "stream_load_check": "lines_right",
    "stream_duplicate_keys": "ledger_right",
    "stream_key_status": "crm_feed",
    "stream_unreplicated_changes": "crm_feed",
    "stream_hourly_change_balance": "crm_feed",
}
CHANGE_SCHEMA = "change_id bigint, side string, id int, changed_at timestamp_ntz"


class LandingZone:
    """A copy of the dataset that delivers one table's rows in random order, one file at a time."""

    def __init__(self, tables, name: str, data_dir: Path, files: int):
        self.folder = str(data_dir)
        self.inbox = data_dir / f"{name}.parquet"
        self.inbox.mkdir(parents=True)
        for table_path in Path(tables.folder).glob("*.parquet"):
            if table_path.stem != name:
                (data_dir / table_path.name).symlink_to(table_path)
        rows = pq.read_table(f"{tables.folder}/{name}.parquet")
        shuffled_indices = Random(0).sample(range(len(rows)), len(rows))
        self.pending = [
            rows.take(shuffled_indices[start::files]) for start in range(files)
        ]

    def deliver(self) -> None:
        pq.write_table(self.pending.pop(), self.inbox / f"{len(self.pending)}.parquet")


def inject_failure_after(patch, target_class, method_name: str, calls: int) -> None:
    """Patch a method to raise once, after call number ``calls`` completes."""
    original = getattr(target_class, method_name)
    call_counter = count(1)

    def failing_wrapper(*args, **kwargs):
        original(*args, **kwargs)
        if next(call_counter) == calls:
            raise RuntimeError("stopped for the test")

    patch.setattr(target_class, method_name, failing_wrapper)


@pytest.mark.parametrize("name", STREAM_SOURCE_TABLES)
def test_output_is_exactly_once_across_restarts(
    spark, odd, tmp_path, monkeypatch, name
):
    landing = LandingZone(odd, STREAM_SOURCE_TABLES[name], tmp_path / "data", files=4)

    def run_stream():
        return getattr(streams, name)(spark, landing.folder, str(tmp_path / "out"))

    landing.deliver()
    run_stream()
    # Fail once after a batch's first table is written, and once just before Spark commits the batch.
    is_append_only = name in ("stream_extract_chunks", "stream_load_check")
    first_write = (
        (IncrementalExport, "append") if is_append_only else (StoredTable, "_commit")
    )
    for target_class, method_name in (first_write, (Monitor, "_on_batch")):
        landing.deliver()
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            inject_failure_after(patch, target_class, method_name, calls=1)
            run_stream()
    landing.deliver()
    odd.assert_states(getattr(streams_sql, name.upper()), run_stream())

    if name == "stream_extract_chunks":
        records_sql = f"({preparation_sql.STAGE_EXTRACT_CHUNKS})"
        staged_df = spark.read.parquet(f"{tmp_path}/out/staged")
        rejected_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
        valid_sql = f"SELECT * EXCLUDE (reject_reason) FROM {records_sql} WHERE reject_reason IS NULL"
        odd.assert_states(valid_sql, staged_df)
        invalid_rows = odd.query(f"FROM {records_sql} WHERE customer_id IS NULL")
        assert rejected_df.count() == len(invalid_rows)


@pytest.fixture
def inbox(spark, tmp_path):
    """Provide a function that appends rows as a new file and returns a stream over all files."""

    def append_file(schema, *rows):
        make_df(spark, schema, *rows).coalesce(1).write.parquet(
            str(tmp_path / "in"), mode="append"
        )
        return read_file_stream(spark, tmp_path / "in", schema)

    return append_file


def test_duplicate_key_is_recorded_on_second_occurrence(spark, inbox, tmp_path):
    monitor = DuplicateKeyMonitor(spark, tmp_path / "out", ["id"], "at")
    assert_rows_equal(monitor.catch_up(inbox("id int, at int", (None, 5), (1, 1))), [])
    assert_rows_equal(
        monitor.catch_up(inbox("id int, at int", (None, None))), [(None, 2, 5, 5)]
    )


def make_change(change_id, side, customer_id, offset_seconds):
    return (
        change_id,
        side,
        customer_id,
        datetime(2025, 7, 1) + timedelta(seconds=offset_seconds),
    )


def test_alert_fires_after_timeout_and_is_cleared_by_late_arriving_replay(
    spark, inbox, tmp_path
):
    monitor = ReplayAlerts(spark, tmp_path / "out", ["id"], seconds=900)

    def alert_ids_after(*changes):
        return sorted(
            row.change_id
            for row in monitor.catch_up(inbox(CHANGE_SCHEMA, *changes)).collect()
        )

    assert (
        alert_ids_after(
            make_change(1, "left", 1, 0),
            make_change(2, "left", 2, 0),
            make_change(3, "x", 9, 900),
        )
        == []
    )
    assert alert_ids_after(
        make_change(4, "right", 2, 901), make_change(5, "right", 3, 30)
    ) == [1, 2]
    assert alert_ids_after(
        make_change(6, "right", 1, 900), make_change(7, "left", 3, 10)
    ) == [2]
    assert alert_ids_after(make_change(1, "left", 1, 0)) == [2]


@pytest.mark.parametrize("tables_stored", [1, 2, 3])
def test_pending_change_survives_failure_between_table_commits(
    spark, inbox, tmp_path, monkeypatch, tables_stored
):
    def make_monitor():
        return ReplayAlerts(spark, tmp_path / "out", ["id"], seconds=900)

    make_monitor().catch_up(inbox(CHANGE_SCHEMA, make_change(1, "left", 1, 0)))
    stream_df = inbox(CHANGE_SCHEMA, make_change(2, "left", 2, 1000))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_after(patch, StoredTable, "_commit", calls=tables_stored)
        make_monitor().catch_up(stream_df)
    alerts_df = make_monitor().catch_up(
        inbox(CHANGE_SCHEMA, make_change(3, "right", 9, 5000))
    )
    assert_rows_equal(alerts_df.select("change_id"), [(1,), (2,)])


@pytest.fixture
def parts_read(monkeypatch):
    """Record the table name and number of partitions read for each ``StoredTable`` scan."""
    original_scan, scans = StoredTable._scan, []

    def record_scan(table, snapshot, partitions):
        scans.append(
            (Path(table.folder.path).name, len(set(partitions) & snapshot.parts.keys()))
        )
        return original_scan(table, snapshot, partitions)

    monkeypatch.setattr(StoredTable, "_scan", record_scan)
    return scans


def test_small_batch_reads_one_status_partition(spark, medium, tmp_path, parts_read):
    landing = LandingZone(medium, "crm_feed", tmp_path / "data", files=1)
    (feed,) = landing.pending
    landing.pending = [feed[:1], feed[1:]]
    for _ in range(2):
        landing.deliver()
        parts_read.clear()
        result_df = streams.stream_key_status(
            spark, landing.folder, str(tmp_path / "out")
        )
    # Exclude the last scan, which reads the final result.
    assert parts_read[:-1] == [("started", 1), ("statuses", 1)]
    medium.assert_states(streams_sql.STREAM_KEY_STATUS, result_df)


def test_batch_prunes_alert_partitions_by_day(spark, inbox, tmp_path, parts_read):
    monitor = ReplayAlerts(spark, tmp_path / "out", ["id"], seconds=900)
    daily_changes = [
        make_change(day, "left", day, 86_400 * day + 43_200) for day in range(10)
    ]
    assert monitor.catch_up(inbox(CHANGE_SCHEMA, *daily_changes)).count() == 9
    parts_read.clear()
    assert (
        monitor.catch_up(
            inbox(CHANGE_SCHEMA, (99, "right", *daily_changes[8][2:]))
        ).count()
        == 8
    )
    assert {
        num_partitions for table, num_partitions in parts_read[:-1] if table == "alerts"
    } == {1}


def test_heavily_duplicated_row_is_partially_deduplicated_without_shuffle(spark):
    df = spark.range(60_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, NULL, id) AS id"
    )
    deduplicated_df = without_nearby_copies(df)
    assert_rows_equal(deduplicated_df.distinct(), df.distinct().collect())
    assert deduplicated_df.filter(
        "id IS NULL"
    ).count() <= 6 and "Exchange" not in get_executed_plan(deduplicated_df)
