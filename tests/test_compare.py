"""Tests for keyed table comparison, summary counts and row-level differences. All data is synthetic."""

from collections import Counter
from math import nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, make_df, make_keyed_definition
from tieout import compare, compare_despite_repeats
from tieout.errors import DuplicateKeys, KeyMissing, NoKey, NotCompared, TypeMismatch
from tieout.jobs.backoffice import LEDGER_DEFINITION, BackOffice
from tieout.jobs.evidence import numeric_column_differences
from tieout.jobs.ledger import aligned_view_comparison, nullable_key_status
from tieout.jobs.preparation import schema_alignment
from tieout.operators.keys import compute_key_stats

PEOPLE_SCHEMA = "id bigint, name string"


def test_assigns_one_status_per_key_and_reports_differences(spark):
    left = make_df(
        spark, PEOPLE_SCHEMA, (1, None), (2, "Iris"), (3, "Jo"), (None, "Kim")
    )
    right = make_df(
        spark, PEOPLE_SCHEMA, (1, None), (2, "Irma"), (4, "Lee"), (None, "Kim ")
    )
    result = compare(left, right, make_keyed_definition("id"))
    statuses = {
        1: "matching",
        2: "different",
        3: "left_only",
        4: "right_only",
        None: "matching",
    }
    assert_rows_equal(result.key_status(), statuses.items())
    assert_rows_equal(result.key_status("left_only"), [(3, "left_only")])
    assert_rows_equal(
        result.summary(), [(4, 4, 3, 2, 1, 1, 1, 0.4, "DIFFERENCES FOUND")]
    )
    assert_rows_equal(result.changed_columns(), [("name", 2, 1)])
    assert_rows_equal(result.column_differences("name"), [(2, "Iris", "Irma")])
    assert_rows_equal(result.changed_cells(), [(2, "name", "Iris", "Irma")])
    assert_rows_equal(result.left_only(), [(3, "Jo")])
    assert_rows_equal(result.right_only(), [(4, "Lee")])


def test_null_key_on_one_side_is_unmatched(spark):
    result = compare(
        make_df(spark, PEOPLE_SCHEMA, (None, "a")),
        make_df(spark, PEOPLE_SCHEMA, (0, "a")),
        make_keyed_definition("id"),
    )
    assert_rows_equal(result.key_status(), [(None, "left_only"), (0, "right_only")])
    assert_rows_equal(result.left_only(), [(None, "a")])


def test_two_empty_tables_match(spark):
    result = compare(
        make_df(spark, PEOPLE_SCHEMA),
        make_df(spark, PEOPLE_SCHEMA),
        make_keyed_definition("id"),
    )
    assert_rows_equal(result.summary(), [(0, 0, 0, 0, 0, 0, 0, 1.0, "MATCH")])
    assert result.left_only().columns == ["id", "name"]


def test_joined_rows_match_when_no_columns_are_compared(spark):
    left = make_df(spark, PEOPLE_SCHEMA, (1, "a"))
    right = make_df(spark, PEOPLE_SCHEMA, (1, "b"))
    result = compare(
        left, right, make_keyed_definition("id", exclude=("name", "unknown"))
    )
    assert result.summary().first().state == "MATCH"
    assert result.changed_columns().count() == result.changed_cells().count() == 0


def test_unmatched_rows_keep_excluded_and_unshared_columns(spark):
    left = make_df(spark, "note string, id int, Own int", ("a", 1, 1), ("b", 2, 2))
    right = make_df(spark, "id int, note string, OWN int", (1, "changed", 9))
    result = compare(left, right, make_keyed_definition("id", exclude=("note",)))
    assert_rows_equal(result.key_status(), [(1, "matching"), (2, "left_only")])
    assert_rows_equal(result.left_only(), [("b", 2, 2)])


def test_nan_is_treated_as_null_by_default(spark):
    left, right = (make_df(spark, "id int, x double", (1, x)) for x in (nan, None))
    assert (
        compare(left, right, make_keyed_definition("id"))
        .summary()
        .first()
        .exact_matches
        == 1
    )
    assert (
        compare(left, right, make_keyed_definition("id"), nan_as_null=False)
        .summary()
        .first()
        .changed_rows
        == 1
    )


@pytest.mark.parametrize("limit", [3, 500_000])
def test_limit_returns_lowest_keys_without_affecting_counts(spark, limit):
    left = spark.range(limit + 40).select("id", F.lit("a").alias("name"))
    result = compare(
        left,
        left.filter("id < 20").withColumn("name", F.lit("b")),
        make_keyed_definition("id"),
    )
    left_only_stats = (
        result.left_only(limit).agg(F.count("*"), F.min("id"), F.max("id")).first()
    )
    assert tuple(left_only_stats) == (limit, 20, limit + 19)
    assert_rows_equal(
        result.column_differences("name", 2), [(0, "a", "b"), (1, "a", "b")]
    )
    assert result.summary().first().left_only == limit + 20


@pytest.mark.parametrize(
    ("left_ids", "right_ids", "side"),
    [([1, 1], [2, 2], "left"), ([1], [2, 2], "right"), ([None, None], [1], "left")],
)
def test_rejects_duplicate_keys_checking_left_side_first(
    spark, left_ids, right_ids, side
):
    left, right = (
        make_df(spark, PEOPLE_SCHEMA, *[(n, "a") for n in ids])
        for ids in (left_ids, right_ids)
    )
    with pytest.raises(DuplicateKeys, match=f"{side} side has 1 duplicate") as exc_info:
        compare(left, right, make_keyed_definition("id"))
    assert exc_info.value.outcome == f"duplicate_{side}"


def test_rejects_empty_or_missing_primary_key(spark):
    left = make_df(spark, PEOPLE_SCHEMA, (1, "a"), (1, "a"))
    right = make_df(spark, "ID bigint, name string")
    with pytest.raises(NoKey):
        compare(left, right, make_keyed_definition())
    with pytest.raises(KeyMissing, match="right side lacks key column id"):
        compare(left, right, make_keyed_definition("name", "id"))


def test_type_mismatch_error_includes_column_name(spark, small):
    with pytest.raises(TypeMismatch, match=r"id \(bigint against int\)"):
        compare(
            make_df(spark, PEOPLE_SCHEMA),
            make_df(spark, "id int"),
            make_keyed_definition("id"),
        )
    with pytest.raises(TypeMismatch, match=r"value_date \(date against string\)"):
        compare_despite_repeats(
            *BackOffice(spark, small.folder).sides(LEDGER_DEFINITION), LEDGER_DEFINITION
        )


@pytest.mark.parametrize(
    "column", ["customer_id", "last_updated_at", "legacy_code", "unknown"]
)
def test_not_compared_error_includes_column_name(spark, small, column):
    with pytest.raises(NotCompared, match=column):
        numeric_column_differences(spark, small.folder, column)


@pytest.mark.parametrize("pair", [compare, compare_despite_repeats])
def test_supports_conflicting_and_special_column_names(spark, pair):
    key_columns = ["left_value", "key_status", "a.b"]
    value_columns = ["status", "in_left", "left_3", 'x `y` "z"', "count", "with space"]
    left, right = (
        spark.range(1)
        .select(*[F.lit(1)] * 3, *[F.lit(value)] * 6)
        .toDF(*key_columns, *value_columns)
        for value in (1.0, 2.0)
    )
    result = pair(left, right, make_keyed_definition(*key_columns))
    assert [
        row.column_name for row in result.changed_columns().collect()
    ] == value_columns
    differences_df = result.column_differences(value_columns[3], limit=1)
    assert differences_df.columns == [*key_columns, "left_value_", "right_value"]
    assert_rows_equal(differences_df, [(1, 1, 1, 1.0, 2.0)])
    assert result.key_status().columns == [*key_columns, "key_status_"]
    assert result.left_only().columns == left.columns


@pytest.mark.parametrize("pair", [compare])
def test_comparison_rules_apply_to_collated_strings_and_variants(spark, pair):
    left, right = (
        make_df(spark, "id int, name string, details string", *rows).selectExpr(
            "id", "name COLLATE UTF8_LCASE AS name", "parse_json(details) AS details"
        )
        for rows in (
            [(1, "a", '{"x": 1, "y": 2}'), (2, "a", "[1]"), (3, "a", None)],
            [(1, "a ", '{"y": 2, "x": 1}'), (2, "A", "[1]"), (3, "a", "null")],
        )
    )
    changed_cells_df = pair(left, right, make_keyed_definition("id")).changed_cells(
        with_values=False
    )
    assert_rows_equal(changed_cells_df, [(2, "name"), (3, "details")])


def test_compares_wide_tables(spark):
    left = spark.range(3).selectExpr("id", *[f"id + {n} AS c{n}" for n in range(400)])
    result = compare(
        left,
        left.withColumn("c399", F.lit(399).cast("bigint")),
        make_keyed_definition("id"),
    )
    assert_rows_equal(result.changed_columns(), [("c399", 401, 2)])


def test_duplicate_keys_can_be_marked_ambiguous(spark):
    left = make_df(spark, PEOPLE_SCHEMA, (1, "a"), (1, "b"), (2, "c"))
    result = compare_despite_repeats(
        left,
        make_df(spark, PEOPLE_SCHEMA, (1, "z"), (2, "c")),
        make_keyed_definition("id"),
    )
    assert_rows_equal(result.key_status(), [(1, "ambiguous"), (2, "matching")])
    assert result.changed_cells().count() == result.right_only().count() == 0
    assert result.summary().first().state == "DIFFERENCES FOUND"


def test_quarantines_all_ambiguous_key_rows_by_side(spark, odd, tmp_path):
    status_df = nullable_key_status(spark, odd.folder, str(tmp_path))
    for side in ("left", "right"):
        quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine_{side}")
        ambiguous_df = status_df.filter(f"key_status = 'ambiguous' AND {side}_rows > 0")
        expected = ambiguous_df.select(
            F.lit(side), "book", "doc_no", f"{side}_rows"
        ).collect()
        assert_rows_equal(
            quarantined_df.groupBy("side", "book", "doc_no").count(), expected
        )


def test_schema_alignment_assigns_column_roles(spark, small):
    rows = {row[:2]: row[2:] for row in schema_alignment(spark, small.folder).collect()}
    assert len(rows) == 16 + 10 + 13
    assert rows["crm", "customer_id"] == (1, 1, "bigint", "bigint", "key")
    assert rows["crm", "credit_limit"] == (
        8,
        10,
        "decimal(14,2)",
        "decimal(14,2)",
        "compared",
    )
    assert rows["crm", "last_updated_at"] == (
        14,
        13,
        "timestamp_ntz",
        "timestamp_ntz",
        "excluded",
    )
    assert rows["crm", "legacy_code"] == (15, None, "string", None, "left_only")
    assert rows["crm", "load_batch"] == (None, 15, None, "int", "right_only")
    assert rows["ledger", "value_date"] == (8, 8, "date", "string", "type_mismatch")
    assert rows["ledger", "origin"][2] == "struct<app:string,terminal:int>"


KEYS = st.tuples(st.sampled_from([None, 0, 1]), st.sampled_from([None, "", "k", "k "]))
VALUES = st.tuples(
    st.sampled_from([None, "", "a", " A", "b"]), st.sampled_from([None, 0, 1, 3])
)
TABLES = st.dictionaries(KEYS, VALUES)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(TABLES, TABLES, st.booleans(), st.booleans(), st.sampled_from([None, 0, 1]))
def test_statuses_match_reference_implementation(
    spark, left, right, trim, case_sensitive, tolerance
):
    def normalize_text(value):
        value = value.strip() if value and trim else value
        return value.lower() if value and not case_sensitive else value

    def get_expected_status(key):
        if key not in left or key not in right:
            return "left_only" if key in left else "right_only"
        (left_text, left_num), (right_text, right_num) = left[key], right[key]
        numbers_match = (
            left_num == right_num
            or None not in (left_num, right_num)
            and abs(left_num - right_num) <= (tolerance or 0)
        )
        return (
            "matching"
            if normalize_text(left_text) == normalize_text(right_text) and numbers_match
            else "different"
        )

    input_dfs = [
        make_df(
            spark, "k int, j string, t string, n int", *[k + v for k, v in side.items()]
        )
        for side in (left, right)
    ]
    rules = {
        "trim_strings": trim,
        "case_sensitive": case_sensitive,
        "numeric_tolerance": tolerance,
    }
    result = compare(*input_dfs, make_keyed_definition("k", "j", **rules))
    assert_rows_equal(
        result.key_status(), [(*key, get_expected_status(key)) for key in left | right]
    )
    counts = Counter(map(get_expected_status, left | right))
    summary = result.summary().first()
    assert (summary.left_total, summary.right_total) == (len(left), len(right))
    assert summary.exact_matches == counts["matching"]
    assert summary.changed_rows == counts["different"]


def test_compares_two_million_rows(spark):
    size = 2_000_000
    left = spark.range(size).selectExpr("id", "id % 1000 AS value")
    right = spark.range(1, size + 1).selectExpr(
        "id", f"id % 1000 + int(id = {size // 2}) AS value"
    )
    summary = compare(left, right, make_keyed_definition("id")).summary().first()
    assert tuple(summary[:7]) == (size, size, size - 1, size - 2, 1, 1, 1)


@pytest.mark.parametrize(
    ("ids", "repeated"),
    [
        ([-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1, None], 0),
        ([1, 1, 2, 2, 3, 65, -1, -1], 3),
        ([None, None, 0], 1),
    ],
)
@pytest.mark.parametrize("key", [["id"], ["name", "id"], ["id", "name"]])
def test_key_stats_distinguish_adjacent_keys_from_duplicates(spark, ids, repeated, key):
    left = make_df(spark, PEOPLE_SCHEMA, *[(n, "a") for n in ids])
    key_stats = compute_key_stats(
        left, make_df(spark, PEOPLE_SCHEMA, (1, "a"), (65, "b")), key
    )
    assert key_stats == ((len(ids), repeated, None in ids), (2, 0, False))


def test_rejects_date_vs_string_without_alignment(spark, small):
    with pytest.raises(TypeMismatch, match="value_date"):
        aligned_view_comparison(spark, small.folder, layouts=())
