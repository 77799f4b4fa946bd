"""Tests for comparison definitions and the registry."""

from pathlib import Path

import pytest

from tests.support import assert_rows_equal, make_df
from tieout import ComparisonDefinition, Registry, ReportOptions, Rules, Source
from tieout.errors import InvalidDefinition, UnknownComparison
from tieout.jobs.preparation import (
    registry_definitions,
    registry_validation,
    report_run_metadata,
)
from tieout.plans.entry import parse_entry

SOURCES = """
left: {connection: a, schema: S, table: T}
right: {connection: b, schema: S, table: U, ignored: 1}
"""
EXAMPLE = Path(__file__).parents[1] / "examples" / "comparisons.yaml"


def test_missing_and_null_fields_use_defaults():
    expected = ComparisonDefinition("n", Source("a", "S", "T"), Source("b", "S", "U"))
    assert expected.rules == Rules(
        True, True, None
    ) and expected.report == ReportOptions(500_000)
    assert ComparisonDefinition.from_yaml("n", SOURCES) == expected
    null_fields = (
        "description:\nprimary_key:\nrules: {trim_strings: null}\nreport:\nteam: x"
    )
    assert ComparisonDefinition.from_yaml("n", SOURCES + null_fields) == expected


def test_definition_round_trips_through_yaml():
    rules = Rules(False, False, 1e-05)
    definition = ComparisonDefinition(
        primary_key=("b", "a"), description="yes", rules=rules
    )
    assert (
        ComparisonDefinition.from_yaml("comparison", definition.to_yaml()) == definition
    )


@pytest.mark.parametrize(
    ("text", "paths"),
    [
        (None, {"entry"}),
        ("- a", {"entry"}),
        ("a: [", {"entry"}),
        ("a: 2025-02-30", {"entry"}),
        ("a: !!python/name:os.system", {"entry"}),
        ("{}", {"left", "right"}),
        ("left: [a]\nright: {schema: ' ', table: 4}", {"left", "right.*"}),
        (SOURCES + "description: 5", {"description"}),
        (
            SOURCES + "primary_key: ID\nexclude_columns: [A, '']",
            {"primary_key", "exclude_columns"},
        ),
        (SOURCES + "rules: []\nreport: 0", {"rules", "report"}),
        (
            SOURCES + "rules: {trim_strings: 1, other: null}",
            {"rules.trim_strings", "rules.other"},
        ),
        *[
            (
                SOURCES + f"rules: {{numeric_tolerance: {value}}}",
                {"rules.numeric_tolerance"},
            )
            for value in ("-1", ".nan", ".inf", "true", "'1'")
        ],
        *[
            (
                SOURCES + f"report: {{detail_row_limit: {value}}}",
                {"report.detail_row_limit"},
            )
            for value in ("0", "1.5", ".inf", "true", 2**63)
        ],
    ],
)
def test_parse_entry_reports_all_validation_errors(text, paths):
    if "right.*" in paths:
        paths = {"left", "right.connection", "right.schema", "right.table"}
    assert set(parse_entry("fine", text).faults) == paths
    assert set(parse_entry("not fine", text).faults) == paths | {"name"}


@pytest.mark.parametrize(
    "settings",
    [{"name": "a\n"}, {"primary_key": "ID"}, {"rules": Rules(numeric_tolerance=-1)}],
)
def test_definition_constructor_validates_arguments(settings):
    with pytest.raises(InvalidDefinition, match=next(iter(settings))):
        ComparisonDefinition(**settings)


def test_example_registry_loads(spark):
    registry = Registry.from_file(spark, str(EXAMPLE))
    assert registry.load("customers").primary_key == ("CUSTOMER_ID",)
    assert registry.load("order_lines").primary_key == ()
    assert registry.faults().count() == 0


def test_load_distinguishes_invalid_name_unknown_name_and_invalid_entry(spark):
    registry = Registry(
        make_df(spark, "comparison_name string, entry_yaml string", ("draft", "{}"))
    )
    with pytest.raises(InvalidDefinition, match="name"):
        registry.load("../draft")
    with pytest.raises(UnknownComparison, match="Draft"):
        registry.load("Draft")
    with pytest.raises(InvalidDefinition, match="left is missing; right is missing"):
        registry.load("draft")


def test_file_without_comparisons_is_rejected(spark, tmp_path):
    (tmp_path / "registry.yaml").write_text("- a")
    with pytest.raises(InvalidDefinition, match="comparisons"):
        Registry.from_file(spark, str(tmp_path / "registry.yaml"))


def test_from_file_preserves_names_and_isolates_errors_per_entry(spark, tmp_path):
    path = tmp_path / "registry.yaml"
    path.write_text("""
        source: &source {connection: a, schema: S, table: T}
        comparisons:
          007: &shared {left: *source, right: *source, description: '5'}
          off: {<<: *shared, primary_key: [ID]}
          draft: {<<: *shared, description: 2025-02-30}""")
    registry = Registry.from_file(spark, str(path))
    assert registry.load("007").description == "5" and registry.load(
        "off"
    ).primary_key == ("ID",)
    assert_rows_equal(registry.faults().drop("message"), [("draft", "entry")])

    path.write_text("comparisons: {a: {}, a: {}}")
    with pytest.raises(InvalidDefinition, match="'a' 2 times"):
        Registry.from_file(spark, str(path))


def test_definitions_coerce_numbers_to_schema_types(spark):
    entry = (
        SOURCES
        + f"rules: {{numeric_tolerance: {10**20}}}\nreport: {{detail_row_limit: 5.0}}"
    )
    registry = Registry(
        make_df(spark, "comparison_name string, entry_yaml string", ("n", entry))
    )
    assert_rows_equal(
        registry.definitions().select("numeric_tolerance", "detail_row_limit"),
        [(1e20, 5)],
    )


def test_registry_definitions_returns_typed_rows(spark, small):
    rows = {
        row[0]: tuple(row[1:])
        for row in registry_definitions(spark, small.folder).collect()
    }
    sources = ("erp_left", "backoffice", "crm", "erp_left", "BACKOFFICE", "CRM")
    assert len(rows) == 13
    assert rows["crm.self-check"] == ("", *sources, [], [], True, True, None, 500_000)
    column_lists = (["COUNTRY", "CUSTOMER_ID"], ["LAST_UPDATED_AT", "NOTES", "FAX"])
    assert rows["crm_by_country"][7:] == (*column_lists, True, True, 0.0, 50)


def test_registry_validation_returns_one_row_per_error(spark, small):
    errors = registry_validation(spark, small.folder).collect()
    paths = {(row.comparison_name, row.field_path) for row in errors}
    assert len(paths) == len(errors) == 22 and all(row.message for row in errors)
    assert len({name for name, _ in paths}) == 14
    examples = {
        ("../crm_up", "name"),
        ("draft_07", "rules.ignore_case"),
        ("draft_11", "entry"),
    }
    assert examples <= paths


def test_report_headers_require_resolved_key(spark, small):
    headers_df = report_run_metadata(spark, small.folder)
    names = {row.comparison_name for row in headers_df.collect()}
    assert len(names) == 10 and "tariffs_weekly" in names
    assert not names & {"ledger_undeclared", "stock_weekly", "depots_weekly"}
    assert_rows_equal(
        headers_df.filter("comparison_name = 'crm.self-check'").drop("comparison_name"),
        [
            (1, "Comparison", "crm.self-check"),
            (2, "Description", "\N{EM DASH}"),
            (3, "Left source", "backoffice.crm"),
            (4, "Left connection ID", "erp_left"),
            (5, "Right source", "BACKOFFICE.CRM"),
            (6, "Right connection ID", "erp_left"),
            (7, "Primary key", "CUSTOMER_ID"),
        ],
    )
