"""Repairs and merges into stored tables are idempotent and independent of batching."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, make_df, make_keyed_definition
from tieout.errors import RepairFailed
from tieout.feeds.incremental import StagedCopies, split_by_capture_time
from tieout.jobs import upkeep, upkeep_sql
from tieout.jobs.backoffice import LINES, BackOffice
from tieout.jobs.evidence_sql import COMPARISON_SUMMARY
from tieout.operators import repair
from tieout.storage.table import StoredTable


def test_change_set_has_one_row_per_mismatch_and_is_idempotent(spark, odd, tmp_path):
    upkeep.repair_merge(spark, odd.folder, str(tmp_path))
    changes_df = spark.read.parquet(f"{tmp_path}/change_sets/1")
    (summary,) = odd.query(COMPARISON_SUMMARY)
    assert dict(changes_df.groupBy("repair_action").count().collect()) == {
        "inserted": summary.left_only,
        "updated": summary.changed_rows,
        "deleted": summary.right_only,
    }
    replica = StoredTable(spark, tmp_path / "copy", LINES.primary_key)
    repair.apply_change_set(replica, changes_df)
    odd.assert_states(upkeep_sql.REPAIR_MERGE, replica.read())

    rerun_df = upkeep.repair_merge(spark, odd.folder, str(tmp_path))
    odd.assert_states(upkeep_sql.REPAIR_MERGE, rerun_df)
    assert spark.read.parquet(f"{tmp_path}/change_sets/3").isEmpty()
    assert (
        changes_df.count()
        == summary.left_only + summary.changed_rows + summary.right_only
    )


def test_repair_preserves_replica_only_columns_and_fails_if_mismatches_remain(
    spark, tmp_path, monkeypatch
):
    source_df = make_df(spark, "id int, name string", (None, "a"), (2, None))
    replica = StoredTable(spark, tmp_path / "copy", ["id"])
    replica.replace(
        make_df(spark, "batch int, name string, id int", (7, "b", 2), (7, "c", 3))
    )
    repair_args = (
        source_df,
        replica,
        make_keyed_definition("id"),
        tmp_path / "changes",
    )
    with monkeypatch.context() as patch, pytest.raises(RepairFailed):
        patch.setattr(repair, "apply_change_set", lambda table, _: table)
        repair.repair(*repair_args)
    assert_rows_equal(repair.repair(*repair_args), [(None, "a", None), (7, None, 2)])


def test_change_feed_handles_out_of_order_and_duplicate_batches(spark, odd, tmp_path):
    back_office = BackOffice(spark, odd.folder)
    feed_df = back_office.table("crm_feed")
    batches = list(split_by_capture_time(feed_df, 4))
    assert sum(batch_df.count() for batch_df in batches) == feed_df.count()
    for batch_df in [*reversed(batches), batches[1]]:
        staged_copies = (
            StagedCopies(back_office.replicated_customers(), tmp_path)
            .load()
            .apply(batch_df)
        )
    odd.assert_states(upkeep_sql.APPLY_CHANGE_FEED, staged_copies.rows())


def test_recompare_retry_is_idempotent_and_next_run_marks_unresolved_keys_open(
    spark, odd, tmp_path
):
    upkeep.incremental_recompare(spark, odd.folder, str(tmp_path), "first")
    retry_df = upkeep.incremental_recompare(spark, odd.folder, str(tmp_path), "first")
    odd.assert_states(upkeep_sql.INCREMENTAL_RECOMPARE, retry_df)
    unresolved_df = retry_df.filter("turnover != 'resolved'")
    expected = unresolved_df.select(
        "customer_id", "new_status", "new_status", F.lit("open")
    ).collect()
    assert_rows_equal(
        upkeep.incremental_recompare(spark, odd.folder, str(tmp_path), "next"), expected
    )
    assert (
        StoredTable(spark, tmp_path / "statuses")
        .read()
        .filter("key_status = 'absent'")
        .isEmpty()
    )


def test_rerunning_a_day_replaces_only_its_row(spark, small, medium, tmp_path):
    initial_rows = upkeep.scheduled_run_history(
        spark, small.folder, str(tmp_path)
    ).collect()
    day = initial_rows[0].run_day
    history_df = upkeep.scheduled_run_history(
        spark, medium.folder, str(tmp_path), days=[day]
    )
    rerun_rows = medium.query(
        f"FROM ({upkeep_sql.SCHEDULED_RUN_HISTORY}) WHERE run_day = '{day}'"
    )
    assert_rows_equal(history_df, [*rerun_rows, *initial_rows[1:]])
