from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, make_df
from tieout.session import parallel_map
from tieout.storage.exports import IncrementalExport, export
from tieout.storage.files import Location, OwnedFolder
from tieout.storage.scratch import (
    TemporaryTable,
    materialize,
    scratch_root,
    scratch_scope,
)
from tieout.storage.table import StoredTable

ROW_SCHEMA = "id int, value string"


def test_merge_upserts_and_deletes_with_null_safe_keys(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "odd [name]*", ["id"])
    snapshot_df = table.replace(
        make_df(spark, ROW_SCHEMA, (1, "a"), (2, "b"), (None, "c"))
    ).read()
    changes_df = make_df(
        spark, ROW_SCHEMA, (2, "gone"), (3, "new"), (None, "d"), (4, None)
    )
    expected = [(1, "a"), (3, "new"), (None, "d"), (4, None)]
    table.merge(changes_df, delete=F.col("value") == "gone")
    assert_rows_equal(StoredTable(spark, table.folder).read(), expected)
    assert_rows_equal(snapshot_df, [(1, "a"), (2, "b"), (None, "c")])
    assert_rows_equal(
        table.merge(changes_df, delete=F.col("value") == "gone").read(), expected
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path, ["id"]).replace(
        make_df(spark, ROW_SCHEMA, (1, "a"))
    )
    failing_df = spark.range(8).selectExpr(
        "int(id)", "if(id = 5, raise_error('stop'), 'b') AS value"
    )
    for write in (table.merge, table.replace):
        with pytest.raises(PySparkException):
            write(failing_df)
    assert_rows_equal(table.read(), [(1, "a")])


def test_batch_replay_is_idempotent(spark, tmp_path):
    for step, batch_id in enumerate((0, 1, 1, 0)):
        IncrementalExport(spark, tmp_path, "log").append(
            make_df(spark, ROW_SCHEMA, (batch_id, "a")), batch=batch_id
        )
        table = StoredTable(spark, tmp_path / "table", ["id"])
        table.merge(make_df(spark, ROW_SCHEMA, (batch_id, str(step))), batch=batch_id)
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/log"), [(0, "a"), (1, "a")])
    assert_rows_equal(table.read(), [(0, "0"), (1, "1")])


def test_merge_reads_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = StoredTable(spark, tmp_path, ["id"])
    table.replace(spark.range(1000).withColumn("value", F.lit("a")))
    original_files = set(table.read().inputFiles())
    update_df = make_df(spark, ROW_SCHEMA, (7, "b"))
    assert table.read_near(update_df).count() < 200
    merged_df = table.merge(update_df).read()
    assert (
        len(original_files) == 8
        and len(original_files & set(merged_df.inputFiles())) == 7
    )
    assert_rows_equal(merged_df, [(n, "b" if n == 7 else "a") for n in range(1000)])


def test_directory_count_stays_bounded_across_batches(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "table", ["id"], part=F.col("id") % 2)
    log = IncrementalExport(spark, tmp_path, "log")
    for batch_id in range(50):
        batch_df = make_df(spark, ROW_SCHEMA, (batch_id % 3, str(batch_id)))
        table.merge(batch_df, batch=batch_id)
        log.append(batch_df, batch=batch_id)
    assert_rows_equal(table.read(), [(2, "47"), (0, "48"), (1, "49")])
    assert log.read().count() == 50
    assert sum(path.is_dir() for path in tmp_path.rglob("*")) <= 9


def test_export_writes_plain_parquet_and_overwrites_only_its_own_output(
    spark, tmp_path
):
    for rows in ([(1, "old"), (2, "kept")], [(3, "kept")]):
        assert_rows_equal(
            export(make_df(spark, ROW_SCHEMA, *rows), tmp_path, "cells", ["value"]),
            rows,
        )
        assert_rows_equal(spark.read.parquet(f"{tmp_path}/cells"), rows)
    assert export(make_df(spark, ROW_SCHEMA), tmp_path, "cells", ["value"]).isEmpty()
    make_df(spark, ROW_SCHEMA, (9, "theirs")).write.parquet(f"{tmp_path}/foreign")
    with pytest.raises(FileExistsError):
        export(make_df(spark, ROW_SCHEMA), tmp_path, "foreign")
    assert spark.read.parquet(f"{tmp_path}/foreign").count() == 1


def test_read_requires_existing_table_and_merge_requires_key(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path).read()
    with pytest.raises(ValueError, match="no key"):
        StoredTable(spark, tmp_path).merge(make_df(spark, ROW_SCHEMA))


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    location = Location(spark, tmp_path) / "new/note.txt"
    location.create_text("größe")
    with pytest.raises(FileExistsError):
        location.create_text("other")
    assert location.read_text() == "größe"


def test_folder_is_removed_only_by_its_owner(spark, tmp_path):
    root = Location(spark, tmp_path)
    (root / "foreign/keep.txt").create_text("keep")
    OwnedFolder(root, "theirs", "another run").claim()
    for name in ("foreign", "theirs"):
        OwnedFolder(root, name, "this run").remove()
        with pytest.raises(FileExistsError):
            OwnedFolder(root, name, "this run").start_afresh()
    OwnedFolder(root, "ours", "this run").claim().remove()
    assert (
        root.names() == ["foreign", "theirs"] and (root / "foreign/keep.txt").exists()
    )


def test_temporary_tables_use_shared_checkpoint_dir(spark):
    with TemporaryTable(spark.range(3)) as df:
        files = [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]
        root = str(scratch_root(spark)).removeprefix("file:")
        assert df.count() == 3 and all(path.is_relative_to(root) for path in files)
    assert not any(path.exists() for path in files)


def test_scratch_root_falls_back_to_warehouse_without_checkpoint_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    warehouse_session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "hdfs:///tables"}
    )
    assert (
        str(scratch_root(warehouse_session)) == "hdfs:///tables/tieout-scratch/tieout"
    )
    checkpoint_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert str(scratch_root(checkpoint_session)) == "hdfs:///shared/tieout"


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def files_exist(df):
        return all(
            Path(uri.removeprefix("file://")).exists() for uri in df.inputFiles()
        )

    before_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_dfs = parallel_map(spark, materialize, [spark.range(3), spark.range(4)])
        assert all(map(files_exist, scoped_dfs))
    after_df = materialize(spark.range(3))
    assert (
        not any(map(files_exist, scoped_dfs))
        and files_exist(before_df)
        and files_exist(after_df)
    )
