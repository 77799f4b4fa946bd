"""End-to-end run tests: staging, rejection, restart, the registry overview, dispatch and the CLI."""

import json
from dataclasses import dataclass, field, replace

import pytest
import yaml

from tests.support import assert_rows_equal, make_df
from tieout.errors import InvalidDefinition, UnknownComparison
from tieout.jobs import backoffice_sql as sql
from tieout.jobs import runs as jobs
from tieout.operators import keys

ROW_SCHEMA = "id int, name string"
STATUSES = [(1, "matching"), (2, "different"), (3, "left_only"), (4, "right_only")]


@dataclass
class RecordingConnection:
    """Fake connection that returns DataFrames by table name and records each read."""

    tables: dict
    reads: list = field(default_factory=list)

    def read(self, spark, source, key=()):
        self.reads.append(source.table)
        return self.tables[source.table]

    def declared_key(self, spark, source):
        return ()


@pytest.fixture
def frames(spark):
    left_df = make_df(spark, ROW_SCHEMA, (1, "a"), (2, "b"), (3, "c"))
    return RecordingConnection(
        {
            "left": left_df,
            "right": make_df(spark, ROW_SCHEMA, (1, "a"), (2, "x"), (4, "d")),
        }
    )


def snapshot_files(directory):
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


class SimulatedInterrupt(Exception):
    pass


def test_named_run_fails_for_unknown_or_invalid_entry(spark, small):
    with pytest.raises(UnknownComparison):
        jobs.run_named_comparison(spark, small.folder, name="absent")
    with pytest.raises(InvalidDefinition):
        jobs.run_named_comparison(spark, small.folder, name="draft_01")


@pytest.mark.parametrize("tables", ["small", "odd", "empty"], indirect=True)
def test_ledger_run_reports_duplicate_keys(spark, tables):
    (left_counts,), (right_counts,) = (
        tables.query(
            f"""SELECT coalesce(sum(n), 0) AS total, count(*) FILTER (n > 1) AS repeated
            FROM (SELECT count(*) AS n FROM ledger_{side} GROUP BY book, doc_no)"""
        )
        for side in ("left", "right")
    )
    row = jobs.run_unsafe_key_comparison(spark, tables.folder).first()
    is_rejected = left_counts.repeated > 0
    assert row.outcome == ("duplicate_left" if is_rejected else "compared")
    assert row[2:6] == (
        left_counts.total,
        right_counts.total,
        left_counts.repeated,
        right_counts.repeated,
    )
    assert (row.reports_written, row.workspace_kept) == (not is_rejected, is_rejected)
    assert "left" in row.message if is_rejected else row.message is None


@pytest.mark.parametrize("tables", ["small", "odd"], indirect=True)
def test_registry_run_applies_per_entry_rules(spark, tables, tmp_path):
    overview_df = jobs.run_whole_registry(
        spark, tables.folder, str(tmp_path), run_id="1"
    )
    rows = {row.comparison_name: tuple(row[1:]) for row in overview_df.collect()}

    def get_expected_result(table, key, differences):
        pairs_sql = sql.paired(table, key, differences)
        return (
            "compared",
            *tables.query(f"SELECT {sql.STATUS_COUNTS} FROM ({pairs_sql})")[0],
        )

    exact_diffs = {name: sql.differs_sql(name) for name in sql.CRM_DIFFERENCES}
    strict_diffs = exact_diffs | {
        "risk_score": sql.differs_sql("risk_score", sql.NAN_AS_NULL)
    }
    strict_diffs["last_updated_at"] = sql.differs_sql("last_updated_at")
    country_diffs = exact_diffs | {
        "risk_score": sql.exceeds_tolerance_sql("risk_score", 0, sql.NAN_AS_NULL),
        "notes": "false",
    }
    for name in ("full_name", "email", "phone", "account_status"):
        country_diffs[name] = sql.differs_sql(name, sql.TRIMMED)
    finance_diffs = sql.LINE_DIFFERENCES | {
        "ordered_at": "false",
        "line_status": "false",
    }
    finance_diffs["amount"] = sql.exceeds_tolerance_sql("amount", 0.005)
    line_key = ["order_id", "line_number"]
    expected = {
        "crm_nightly": get_expected_result("crm", ["customer_id"], sql.CRM_DIFFERENCES),
        "crm_strict": get_expected_result("crm", ["customer_id"], strict_diffs),
        "crm_by_country": get_expected_result(
            "crm", ["country", "customer_id"], country_diffs
        ),
        "lines_nightly": get_expected_result("lines", line_key, sql.LINE_DIFFERENCES),
        "lines_finance": get_expected_result("lines", line_key, finance_diffs),
    }
    assert {name: rows[name][:5] for name in expected} == expected
    assert rows["crm.self-check"][2:] == (0, 0, 0, "MATCH")
    rejections = {
        "ledger_close": "duplicate_left",
        "crm_buyers": "duplicate_right",
        "crm_legacy": "key_missing",
        "ledger_undeclared": "no_key",
        "../crm_up": "invalid",
    }
    stock_filter = "owner_name = 'BACKOFFICE' AND table_name = 'STOCK'"
    if tables.query(f"FROM dict_constraints WHERE {stock_filter}"):
        rejections |= {
            "stock_weekly": "key_mismatch",
            "tariffs_weekly": "unknown_source",
        }
    assert all(
        rows[name] == (outcome, *[None] * 5) for name, outcome in rejections.items()
    )
    published = {path.parts[-3] for path in tmp_path.glob("*/1/manifest.json")}
    assert len(rows) == 27 and published == {*expected, "crm.self-check"}


def test_request_dispatch_is_idempotent(spark, odd, tmp_path):
    for _ in range(2):
        decisions_df = jobs.run_request_dispatch(spark, odd.folder, str(tmp_path))
    queue_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("queue", "quarantine")
    )
    assert queue_df.count() == decisions_df.filter("decision = 'accepted'").count() > 0
    assert queue_df.count() + quarantine_df.count() == len(
        odd.query("SELECT DISTINCT * FROM run_requests")
    )
    assert {"conf", "decision"} <= set(quarantine_df.columns)


def test_extract_run_writes_status_counts_and_quarantined_records(spark, odd, tmp_path):
    statuses_df = jobs.run_extract_comparison(
        spark, odd.folder, str(tmp_path), run_id="1"
    )

    def read_output(name):
        return spark.read.parquet(f"{tmp_path}/crm_extract/1/{name}")

    assert_rows_equal(
        read_output("status_counts"),
        statuses_df.groupBy("key_status").count().collect(),
    )
    records_sql = f"WITH {sql.RECORDS_CTE} SELECT chunk_id, record_no FROM records"
    quarantine_filters = {
        "quarantine": "WHERE reject_reason IS NOT NULL",
        "quarantine_ambiguous": "QUALIFY count(customer_id) OVER (PARTITION BY customer_id) > 1",
    }
    for name, condition in quarantine_filters.items():
        odd.assert_states(
            f"{records_sql} {condition}",
            read_output(name).select("chunk_id", "record_no"),
        )
