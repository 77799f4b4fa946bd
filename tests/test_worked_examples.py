"""Test jobs on small synthetic inputs against hand-computed results and schemas."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan

import pytest
from pyspark.sql.types import StructType

from tests import hostile
from tests.support import (
    LARGE_TABLE_CONF,
    assert_rows_equal,
    make_df,
    make_keyed_definition,
    settings,
)
from tieout import ComparisonDefinition, compare
from tieout.analysis.key_search import find_minimal_unique_keys
from tieout.analysis.one_sided import find_unmatched_key_ranges
from tieout.errors import TypeMismatch
from tieout.jobs import breakdowns, diagnosis, ledger, preparation, runs, tuning, upkeep
from tieout.operators.alignment import match_columns_by_content

LINE_KEY_COLUMNS = "order_id line_number"
STATUS_COUNTS_SCHEMA = (
    "matching bigint, different bigint, left_only bigint, right_only bigint"
)
NOON = datetime(2025, 3, 1, 12)


def offset_from_noon(**offset):
    return NOON + timedelta(**offset)


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def sides(table: str, columns: str, left: list[tuple], right: list[tuple]) -> dict:
    return {
        f"{table}_left": rows(columns, *left),
        f"{table}_right": rows(columns, *right),
    }


def paired(table: str, columns: str, *pairs: tuple) -> dict:
    """Build left and right tables from row pairs, keyed 1, 2, ...; None marks a missing row."""
    key_columns = "customer_id" if table == "crm" else LINE_KEY_COLUMNS
    keyed_sides = (
        [
            (n, *[1] * (key_columns == LINE_KEY_COLUMNS), *row)
            for n, row in enumerate(side, 1)
            if row is not None
        ]
        for side in zip(*pairs)
    )
    return sides(table, f"{key_columns} {columns}", *keyed_sides)


def assert_table(actual_df, schema: str, *expected: tuple) -> None:
    assert actual_df.schema.simpleString() == StructType.fromDDL(schema).simpleString()
    assert_rows_equal(actual_df, expected)


@pytest.fixture
def run(spark, small, tmp_path):
    """Provide a function that runs a job on the given tables, with unspecified columns set to null."""
    return lambda job, tables, **options: job(
        spark, str(hostile.write(tmp_path, small.folder, tables)), **options
    )


def test_catalog_key_agreement(run):
    declared_keys = {
        "erp_left": {"SAME": "AB", "ORDER": "AB", "HALF": "A", "NONE": "", "OLD": "A"},
        "erp_right": {"SAME": "AB", "ORDER": "BA", "HALF": "", "NONE": "A", "NEW": ""},
        "other": {"FAR": "A"},
    }
    tables = {"dict_constraints": [], "dict_cons_columns": []}
    for connection, keys in declared_keys.items():
        for table, key in keys.items():
            values = connection, "O", table, table, "P" if key else "C"
            columns = (
                "connection_id owner_name table_name constraint_name constraint_type"
            )
            (constraint,) = rows(columns, values)
            tables["dict_constraints"].append(constraint)
            key_columns = rows("column_position column_name", *enumerate(key, 1))
            tables["dict_cons_columns"] += [
                constraint | column for column in reversed(key_columns)
            ]
    assert_table(
        run(preparation.catalog_key_agreement, tables),
        "owner_name string, table_name string, left_key string, right_key string, verdict string",
        ("O", "SAME", "A, B", "A, B", "resolved"),
        ("O", "ORDER", "A, B", "B, A", "key_mismatch"),
        ("O", "HALF", "A", None, "key_mismatch"),
        ("O", "NONE", None, "A", "no_key"),
        ("O", "OLD", "A", None, "left_only"),
        ("O", "NEW", None, None, "right_only"),
    )


def test_respelled_keys(run):
    left = [("MAIN", 1), ("MAIN", 2), ("MAIN", 3), ("MAIN", 4)]
    right = [
        ("main ", 1),
        ("Main", 2),
        (" MAIN", 2),
        ("MAIN", 3),
        ("main", 3),
        ("MAIN\t", 4),
    ]
    assert_table(
        run(ledger.respelled_keys, sides("ledger", "book doc_no", left, right)),
        "book string, doc_no bigint, candidate_count bigint, right_book string",
        ("MAIN", 1, 1, "main "),
        ("MAIN", 2, 2, None),
    )


def test_minimal_unique_keys(run):
    left = [("A", 1, 10), ("A", 1, 10), ("A", 2, 20), (None, 1, None)]
    right = [("A", 1, 10), (None, 1, 30), (None, 2, 40)]
    assert_table(
        run(
            ledger.minimal_unique_keys,
            sides("ledger", "book doc_no control_no", left, right),
        ),
        "key_columns string, column_count int, shared_keys bigint",
        ("book,doc_no", 2, 2),
        ("control_no", 1, 1),
    )


def test_finds_minimal_unique_keys_in_wide_table(spark):
    constant_columns = [f"{n} AS idle_{n}" for n in range(66)]
    varying_columns = ["id % 2 AS a", "id % 4 AS b", "id DIV 2 AS c", "id AS d"]
    wide_df = spark.range(8).selectExpr(*constant_columns, *varying_columns)
    keys_df = find_minimal_unique_keys(wide_df, wide_df, wide_df.columns)
    assert_rows_equal(keys_df, [("a,c", 2, 8), ("b,c", 2, 8), ("d", 1, 8)])


def test_column_profiles(run):
    names = [(1, " é"), (2, ""), (3, None), (4, "Jo\t"), (5, "Jo\t")]
    profiles_df = run(
        tuning.column_profiles, sides("crm", "customer_id full_name", names, names[2:3])
    )
    assert profiles_df.count() == 7 + 6
    assert_table(
        profiles_df.filter("column_name = 'full_name'"),
        """side string, column_name string, row_count bigint, null_count bigint, empty_count bigint,
        padded_count bigint, distinct_count bigint, max_length int, total_bytes bigint""",
        ("left", "full_name", 5, 1, 1, 1, 3, 3, 9),
        ("right", "full_name", 1, 1, 0, 0, 0, None, 0),
    )


def test_amount_distribution_shift(run):
    left = [
        ("EUR", 1),
        ("EUR", 2),
        ("EUR", 2),
        ("EUR", 9),
        ("EUR", None),
        (None, 5),
        ("USD", 1),
    ]
    right = [("EUR", 2), ("EUR", 9), (None, 6)]
    assert_table(
        run(
            tuning.amount_distribution_shift,
            sides("lines", "currency amount", left, right),
        ),
        "currency string, left_rows bigint, right_rows bigint, max_share_gap double",
        ("EUR", 4, 2, 0.25),
        (None, 1, 1, 1.0),
    )


def test_text_rule_matrix(run):
    right_values = ["a ", "A", "A", " A", "a\t", None]
    pairs = [(("a",), (value,)) for value in right_values] + [(("alone",), None)]
    matrix_df = run(tuning.text_rule_matrix, paired("crm", "email", *pairs))
    assert matrix_df.count() == 24
    assert_table(
        matrix_df.filter("difference_count > 0"),
        "column_name string, trim_strings boolean, case_sensitive boolean, difference_count bigint",
        ("email", False, True, 6),
        ("email", True, True, 5),
        ("email", False, False, 4),
        ("email", True, False, 2),
    )


def test_change_patterns(run):
    right_rows = [
        (1.00005, " JO"),
        (2.0, "Kim"),
        (nan, "Jo"),
        (3.0, "Jo"),
        (1.0, ""),
        None,
    ]
    tables = paired(
        "crm", "risk_score full_name", *[((1.0, "Jo"), row) for row in right_rows]
    )
    assert_table(
        run(diagnosis.change_patterns, tables),
        "pattern string, pair_count bigint, share double, example_customer_id bigint",
        ("full_name,risk_score", 1, 0.25, 2),
        ("risk_score", 2, 0.5, 3),
        ("full_name", 1, 0.25, 5),
    )


def test_text_difference_causes(run):
    right_values = [None, "Jo Ée ", " JO ÉE", "Jo\tÉe", "Jo", "", "Jo Ex", "Jo Ée"]
    pairs = [(("Jo Ée",), (value,)) for value in right_values] + [((None,), ("x",))]
    assert_table(
        run(diagnosis.text_difference_causes, paired("crm", "notes", *pairs)),
        """customer_id bigint, column_name string, cause string, left_length int, right_length int,
        first_difference int""",
        (1, "notes", "missing_right", 5, None, None),
        (2, "notes", "padding", 5, 6, 6),
        (3, "notes", "letter_case", 5, 6, 1),
        (4, "notes", "white_space", 5, 5, 3),
        (5, "notes", "truncated", 5, 2, 3),
        (6, "notes", "truncated", 5, 0, 1),
        (7, "notes", "other", 5, 5, 4),
        (9, "notes", "missing_left", None, 1, None),
    )


def test_code_transitions(run):
    pairs = [
        (("web",), right_row)
        for right_row in [("WEB ",), ("WEB",), (None,), (" web",), None]
    ]
    assert_table(
        run(diagnosis.code_transitions, paired("lines", "channel", *pairs)),
        """column_name string, left_value string, right_value string, pair_count bigint,
        share_of_left_value double""",
        ("channel", "web", "WEB", 2, 0.5),
        ("channel", "web", None, 1, 0.25),
    )


def test_timestamp_offsets(run):
    fractional_ts = offset_from_noon(microseconds=5)
    next_day = offset_from_noon(days=1)
    timestamps = [
        (NOON, offset_from_noon(hours=-2)),
        (next_day, offset_from_noon(hours=22)),
        (NOON, offset_from_noon(hours=-12)),
    ]
    timestamps += [
        (fractional_ts, NOON),
        (NOON, fractional_ts),
        (None, NOON),
        (NOON, None),
        (NOON, NOON),
    ]
    pairs = [
        (("web", left_ts), ("other", right_ts)) for left_ts, right_ts in timestamps
    ]
    assert_table(
        run(diagnosis.timestamp_offsets, paired("lines", "channel ordered_at", *pairs)),
        """channel string, cause string, offset_hours bigint, pair_count bigint,
        first_at timestamp_ntz, last_at timestamp_ntz""",
        ("web", "whole_hours", -2, 2, NOON, next_day),
        ("web", "time_dropped", None, 1, NOON, NOON),
        ("web", "fraction_dropped", None, 1, fractional_ts, fractional_ts),
        ("web", "other", None, 1, NOON, NOON),
        ("web", "missing_left", None, 1, None, None),
        ("web", "missing_right", None, 1, NOON, NOON),
    )


def test_three_way_comparison(run):
    names = ["xaa", "axa", "aax", "abc", "aaa", "abc"]
    tables = paired(
        "crm", "full_name", *[((left,), (right,)) for left, right, _ in names]
    )
    # The last customer has a duplicate key in the extract, so it is excluded.
    records = [(1, n, f"{n}|{name[2]} |||") for n, name in enumerate(names, 1)] + [
        (2, 1, "6|c|||")
    ]
    tables["crm_extract"] = rows("chunk_id record_no record_text", *records, records[0])
    assert_table(
        run(diagnosis.three_way_comparison, tables),
        "customer_id bigint, column_name string, odd_source string",
        *[
            (n, "full_name", source)
            for n, source in enumerate(["left", "right", "extract", "all"], 1)
        ],
    )


def test_missing_key_runs(run):
    left = [(1, 1), (1, 2), (5, 1), (5, 2), (6, 1), (8, 1)]
    right = [(5, 2), (7, 3), (7, 9)]
    assert_table(
        run(diagnosis.missing_key_runs, sides("lines", LINE_KEY_COLUMNS, left, right)),
        """first_order_id bigint, first_line_number bigint, last_order_id bigint,
        last_line_number bigint, key_status string, key_count bigint""",
        (1, 1, 5, 1, "left_only", 3),
        (6, 1, 6, 1, "left_only", 1),
        (7, 3, 7, 9, "right_only", 2),
        (8, 1, 8, 1, "left_only", 1),
    )


def test_unmatched_key_range_can_span_multiple_partitions(spark):
    with settings(spark, LARGE_TABLE_CONF):
        ranges_df = find_unmatched_key_ranges(
            spark.range(8000), spark.range(6000, 6001), ["id"]
        )
    assert_rows_equal(
        ranges_df, [(0, 5999, "left_only", 6000), (6001, 7999, "left_only", 1999)]
    )


def test_renumbered_customers(run):
    day = date(2020, 1, 1)
    left = [
        (1, "Jo", day),
        (2, "Al", day),
        (3, "Bo", day),
        (4, "bo", day),
        (5, "Cy", None),
    ]
    right = [
        (11, " JO", day),
        (12, "Al", day),
        (13, "Al", day),
        (14, "Bo", day),
        (15, "Cy", None),
    ]
    tables = sides("crm", "customer_id full_name opened_on", left, right)
    assert_table(
        run(diagnosis.renumbered_customers, tables),
        "customer_id bigint, candidate_count bigint, verdict string, new_customer_id bigint",
        (1, 1, "renumbered", 11),
        (2, 2, "ambiguous", None),
        (3, 1, "ambiguous", None),
        (4, 1, "ambiguous", None),
        (5, 0, "lost", None),
    )


def test_missing_and_orphaned_lines(run):
    left = [(1, 1, 7), (1, 2, 8), (2, 1, 8), (3, 1, 9), (4, 1, None), (5, 1, 7)]
    tables = sides(
        "lines",
        f"{LINE_KEY_COLUMNS} customer_id",
        left,
        [(1, 1, 8), (6, 1, 8), (6, 2, 9)],
    )
    tables |= sides("crm", "customer_id", [(7,), (8,)], [(7,)])
    assert_table(
        run(diagnosis.missing_lines_by_parent, tables),
        "order_id bigint, line_number bigint, customer_id bigint, cause string",
        (1, 2, 8, "order_incomplete"),
        (2, 1, 8, "customer_missing"),
        (3, 1, 9, "customer_unknown"),
        (4, 1, None, "customer_unknown"),
        (5, 1, 7, "order_missing"),
    )
    assert_table(
        run(diagnosis.orphaned_lines, tables),
        "customer_id bigint, left_orphans bigint, right_orphans bigint, broken_on string",
        (8, 0, 2, "right"),
        (9, 1, 1, "both"),
    )


def test_match_rate_by_segment(run):
    web_row = ("web", "EUR")
    pairs = [
        (web_row, (" web", "EUR")),
        (web_row, None),
        (("web", None), web_row),
        (None, ("shop", "EUR")),
    ]
    assert_table(
        run(
            breakdowns.match_rate_by_segment,
            paired("lines", "channel currency", *pairs),
        ),
        f"grain string, channel string, currency string, {STATUS_COUNTS_SCHEMA}, exact_match_rate double",
        ("both", "web", "EUR", 1, 0, 1, 0, 0.5),
        ("both", "web", None, 0, 1, 0, 0, 0.0),
        ("both", "shop", "EUR", 0, 0, 0, 1, 0.0),
        ("channel", "web", None, 1, 1, 1, 0, 1 / 3),
        ("channel", "shop", None, 0, 0, 0, 1, 0.0),
        ("currency", None, "EUR", 1, 0, 1, 1, 1 / 3),
        ("currency", None, None, 0, 1, 0, 0, 0.0),
        ("total", None, None, 1, 1, 1, 1, 0.25),
    )


def test_daily_match_rate(run):
    day_1 = (NOON,)
    day_7 = (offset_from_noon(days=6),)
    day_8 = (offset_from_noon(days=7),)
    pairs = [(day_1, day_1), (day_7, day_1), (None, day_8), ((None,), day_1)]
    assert_table(
        run(breakdowns.daily_match_rate, paired("lines", "ordered_at", *pairs)),
        f"order_day date, {STATUS_COUNTS_SCHEMA}, exact_match_rate double, trailing_rate double",
        (date(2025, 3, 1), 1, 0, 0, 0, 1.0, 1.0),
        (date(2025, 3, 7), 0, 1, 0, 0, 0.0, 0.5),
        (date(2025, 3, 8), 0, 0, 0, 1, 0.0, 0.0),
        (None, 0, 1, 0, 0, 0.0, None),
    )


def test_order_status_rollup(run):
    left = [(1, 1, 5), (2, 1, 5), (2, 2, 5), (3, 1, 5), (3, 2, 5), (4, 1, 5)]
    right = [(1, 1, 5), (2, 1, 5), (2, 2, 6), (3, 1, 6), (5, 1, 5)]
    assert_table(
        run(
            breakdowns.order_status_rollup,
            sides("lines", f"{LINE_KEY_COLUMNS} quantity", left, right),
        ),
        f"order_id bigint, {STATUS_COUNTS_SCHEMA}, order_status string",
        (1, 1, 0, 0, 0, "matching"),
        (2, 1, 1, 0, 0, "values_differ"),
        (3, 0, 1, 1, 0, "lines_differ"),
        (4, 0, 0, 1, 0, "left_only"),
        (5, 0, 0, 0, 1, "right_only"),
    )


def test_amount_bridge(run):
    pairs = [
        (("EUR", 1), None),
        (("EUR", 20), (None, 21)),
        (("EUR", 300), ("EUR ", None)),
    ]
    amount_columns = "left_amount left_only_amount moved_out changed_amount moved_in right_only_amount"
    amounts_ddl = "".join(
        f", {name} decimal(38,4)" for name in [*amount_columns.split(), "right_amount"]
    )
    tables = paired("lines", "currency amount", *pairs, (None, ("EUR", 4)))
    assert_table(
        run(breakdowns.amount_bridge, tables),
        f"currency string{amounts_ddl}",
        ("EUR", *map(Decimal, (321, 1, 20, -300, 0, 4, 4))),
        (None, *map(Decimal, (0, 0, 0, 0, 21, 0, 21))),
    )


def make_change_feed(*changes: tuple) -> list[dict]:
    """Build CDC rows from (side, customer_id, op, seconds after noon, full_name), with IDs from 1."""
    events = [
        (n, *row[:3], offset_from_noon(seconds=row[3]), row[4])
        for n, row in enumerate(changes, 1)
    ]
    return rows(
        "change_id side customer_id op changed_at full_name", *events, events[0]
    )


def test_exception_aging(run):
    matching_pair = (("a",), ("a",))
    differing_pair = (("a",), ("b",))
    tables = paired(
        "crm", "full_name", differing_pair, differing_pair, matching_pair, matching_pair
    )
    tables["crm_feed"] = make_change_feed(
        *[("left", 1, "U", 1, "c"), ("left", 1, "U", 2, "d")],
        *[
            ("right", 2, "U", 1, "a"),
            ("right", 2, "D", 2, None),
            ("left", 2, "U", 3, "x"),
        ],
        *[
            ("left", 3, "U", 1, "x"),
            ("right", 3, "U", 1, "x "),
            ("right", 5, "I", 4, "new"),
        ],
    )
    assert_table(
        run(upkeep.exception_aging, tables),
        "customer_id bigint, key_status string, open_since timestamp_ntz",
        (1, "different", None),
        (2, "left_only", offset_from_noon(seconds=2)),
        (5, "right_only", offset_from_noon(seconds=4)),
    )


def test_replication_lag(run):
    changes = make_change_feed(
        *[
            ("left", 1, "U", 10, "a"),
            ("left", 1, "U", 12.5, "b"),
            ("left", 1, "D", 20, None),
        ],
        *[
            ("right", 1, "U", 9, "a"),
            ("right", 1, "U", 15, " a"),
            ("right", 1, "U", 15, "b"),
        ],
    )
    assert_table(
        run(upkeep.replication_lag, {"crm_feed": changes}),
        """change_id bigint, customer_id bigint, replay_change_id bigint, lag_seconds bigint,
        intact boolean""",
        (1, 1, 5, 5, True),
        (2, 1, 5, 2, False),
        (3, 1, None, None, None),
    )


def test_columns_are_matched_by_content(spark):
    left = [(1, "Jo", 0.0, True), (2, "Al", nan, None), (3, "lone", 1.0, True)]
    right = [(1, "JO", "Jo ", "Jo", -0.0), (2, "Al", "Al", "Al", nan)]
    mapping_df = match_columns_by_content(
        make_df(spark, "id int, name string, score double, flag boolean", *left),
        make_df(spark, "id int, c1 string, c2 string, c3 string, c4 double", *right),
        ["id"],
    )
    assert_table(
        mapping_df,
        "left_column string, right_column string, supporting_pairs bigint, filled_pairs bigint",
        ("name", "c2", 2, 2),
        ("score", "c4", 1, 1),
        ("flag", None, 0, 1),
    )


def test_migration_acceptance(spark, run, tmp_path):
    source_row = (1, "CANCELLED ", Decimal("1.005"), offset_from_noon(seconds=0.9))
    rounded_amount = Decimal("1.01")
    migrated_rows = [
        (11, " VOID", rounded_amount, NOON),
        (1, "void", Decimal(1), offset_from_noon(seconds=1)),
        source_row,
        None,
    ]
    migrated_rows += [(12, None, Decimal("1.004"), source_row[3])]
    pairs = [(source_row, migrated_row) for migrated_row in migrated_rows]
    tables = paired("lines", "customer_id line_status amount ordered_at", *pairs)
    customer_versions = [(customer_id, "Jo", NOON.date()) for customer_id in (1, 11)]
    tables |= sides(
        "crm",
        "customer_id full_name opened_on",
        customer_versions[:1],
        customer_versions[1:],
    )
    assert_table(
        run(runs.run_migration_acceptance, tables, output_dir=tmp_path, run_id="1"),
        """order_id bigint, line_number bigint, key_status string, explained_columns string,
        open_columns string""",
        (1, 1, "explained", "customer_id,amount,line_status,ordered_at", None),
        (2, 1, "different", "amount", "line_status,ordered_at"),
        (4, 1, "left_only", None, None),
        (5, 1, "different", None, "customer_id,amount,line_status"),
    )

    def read_output(name):
        return spark.read.parquet(f"{tmp_path}/lines_migration/1/acceptance/{name}")

    assert_rows_equal(read_output("ids/customer_id"), [(1, 11)])
    assert_rows_equal(
        read_output("evidence/amount"), [(5, 1, source_row[2], Decimal("1.004"))]
    )
    assert_rows_equal(
        read_output("Summary").filter("column_name = 'amount'"),
        [(1, 0, True, "amount", 2, 1)],
    )


def test_numbers_by_value_allows_comparing_different_numeric_types(spark):
    large_value = Decimal(10**37)
    tiny_value = Decimal("0.00001")
    left = [
        (1, 2**53 + 1, 0),
        (2, 1, large_value),
        (3, 1, 0),
        (4, None, large_value),
        (5, 0, 0),
    ]
    right = [
        (1, 2.0**53, tiny_value),
        (2, inf, 1),
        (3, 1.0, 2 * tiny_value),
        (4, nan, None),
    ]
    left = make_df(spark, "id int, a bigint, b decimal(38,0)", *left)
    right = make_df(spark, "id decimal(38,10), a double, b decimal(38,10)", *right)
    definition_yaml = (
        make_keyed_definition("id", numeric_tolerance=1)
        .to_yaml()
        .replace("tolerance: 1", "tolerance: 1e-5")
    )
    definition = ComparisonDefinition.from_yaml("retyped", definition_yaml)
    with pytest.raises(TypeMismatch):
        compare(left, right, definition)
    with pytest.raises(TypeMismatch, match="a .bigint against double"):
        compare(
            left,
            right,
            make_keyed_definition("a"),
            enforced_key=True,
            numbers_by_value=True,
        )
    result = compare(left, right, definition, numbers_by_value=True)
    changed_df = result.key_status("different", changed=result.changed_names())
    assert_rows_equal(
        changed_df.selectExpr("int(id)", "changed"), [(2, "a,b"), (3, "b"), (4, "b")]
    )
    assert_table(
        result.left_only(), "id int, a bigint, b decimal(38,0)", (5, 0, Decimal(0))
    )
    assert [dtype for _, dtype in result.column_differences("a").dtypes[1:]] == [
        "bigint",
        "double",
    ]
