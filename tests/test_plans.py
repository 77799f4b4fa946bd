"""Physical plans avoid scans, joins and shuffles that would not scale to large tables."""

import re
from unittest.mock import Mock

import pytest

from tests.support import (
    LARGE_TABLE_CONF,
    get_executed_plan,
    make_keyed_definition,
    settings,
)
from tieout import compare
from tieout.analysis import one_sided
from tieout.jobs import find_jobs

JOBS = find_jobs()


@pytest.fixture
def plan_of(spark, small):
    with settings(
        spark, LARGE_TABLE_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield lambda name: get_executed_plan(JOBS[name](spark, small.folder))


@pytest.mark.parametrize(
    ("name", "joins", "shuffles"),
    [
        ("crm_key_status", 1, 2),
        ("comparison_summary", 1, 3),
        ("changed_columns", 1, 3),
        ("tolerance_sweep", 1, 3),
        ("exclusion_impact", 1, 3),
        ("typed_column_differences", 0, 1),
        ("keyless_row_differences", 0, 1),
        ("control_totals", 0, 1),
        ("duplicate_keys", 0, 2),
        ("latest_version_comparison", 0, 2),
        ("narrow_mismatch_ranges", 0, 2),
    ],
)
def test_one_scan_per_table_and_no_extra_shuffles(plan_of, name, joins, shuffles):
    plan = plan_of(name)
    assert plan.count("FileScan") == 2
    assert (plan.count("Join "), plan.count("Exchange ")) == (joins, shuffles)
    assert not re.search("Window|Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("keys_only_comparison", "order_id:bigint,line_number:bigint"),
        ("numeric_column_differences", "customer_id:bigint,balance:decimal(18,6)"),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, columns):
    assert re.findall("ReadSchema: struct<(.*)>", plan_of(name)) == [columns] * 2


def test_column_evidence_avoids_outer_join(plan_of):
    assert "Outer" not in plan_of("text_column_differences")


@pytest.mark.parametrize("name", ["capped_evidence", "evidence_sample"])
def test_evidence_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit.*Partial", plan_of(name))


def test_missing_key_runs_shuffle_each_key_once(plan_of, monkeypatch):
    monkeypatch.setattr(
        one_sided, "materialize", materialize_spy := Mock(wraps=one_sided.materialize)
    )
    plan_of("missing_key_runs")
    plan = get_executed_plan(*materialize_spy.call_args.args)
    assert "Join" not in plan and plan.count("Exchange rangepartitioning") == 1
    # The other exchange shuffles only the unmatched keys, plus one row per slice.
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["slice"]


def test_bucketed_tables_are_joined_without_shuffle(spark):
    for name in ("bucketed_left", "bucketed_right"):
        spark.range(100).selectExpr("id", "id AS value").write.bucketBy(
            4, "id"
        ).saveAsTable(name)
    with settings(spark, LARGE_TABLE_CONF):
        result = compare(
            spark.table("bucketed_left"),
            spark.table("bucketed_right"),
            make_keyed_definition("id"),
        )
        assert "Exchange" not in get_executed_plan(result.key_status())
