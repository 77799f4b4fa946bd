"""Tests for published evidence, the manifest and the dashboard. All rows and settings are synthetic."""

import csv
import json
from dataclasses import replace
from tieout import compare
from tieout.jobs.evidence import changed_cells_export

ACCOUNTS_SCHEMA = "id int, name string, amount decimal(9,2)"


def test_changed_cells_export_removes_stale_partitions(spark, small, empty, tmp_path):
    def get_partition_dirs():
        return {
            path.name
            for path in (tmp_path / "changed_cells").iterdir()
            if path.is_dir()
        }

    cells_df = changed_cells_export(spark, small.folder, str(tmp_path))
    assert get_partition_dirs() == {
        f"column_name={row.column_name}" for row in cells_df.collect()
    }
    assert changed_cells_export(spark, empty.folder, str(tmp_path)).count() == 0
    assert get_partition_dirs() == set()
