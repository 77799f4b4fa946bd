"""Tests for value comparison under each comparison rule."""

from datetime import datetime, timedelta
from decimal import Decimal as D
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, settings
from tieout import Rules
from tieout.functions.values import format_as_string, fingerprint, values_differ

DEFAULT_RULES = Rules()
EXACT_RULES = Rules(trim_strings=False)
IGNORE_CASE_RULES = Rules(case_sensitive=False)
IGNORE_CASE_NO_TRIM_RULES = Rules(trim_strings=False, case_sensitive=False)
NOON = datetime(2025, 1, 1, 12)
MAX_DECIMAL = D("9" * 28 + "." + "9" * 10)
REORDERED_MAPS = ([{"m": {1: 1, 2: 2}}], [{"m": {2: 2, 1: 1}}])


def make_tolerance_rules(tolerance):
    return Rules(numeric_tolerance=tolerance)


# Each case is (data type, rules, matching pairs, differing pairs).
CASES = [
    (
        "string",
        DEFAULT_RULES,
        [(" a ", "a"), ("", " "), ("\xa0a\N{EM SPACE}", "a")],
        [("a", "A")],
    ),
    (
        "string",
        DEFAULT_RULES,
        [],
        [("\ta", "a"), ("a\n", "a"), ("a \n", "a\n"), ("a b", "ab")],
    ),
    ("string", EXACT_RULES, [("a ", "a ")], [("a ", "a"), ("a", "A")]),
    (
        "string",
        IGNORE_CASE_RULES,
        [("  Ada ", "ada"), ("ΑΣ", "ασ"), ("İ", "i")],
        [("ΑΣ", "ας"), ("ß", "SS")],
    ),
    (
        "string",
        IGNORE_CASE_RULES,
        [],
        [("é", "e\N{COMBINING ACUTE ACCENT}"), ("I", "ı")],
    ),
    ("string", IGNORE_CASE_NO_TRIM_RULES, [("A ", "a ")], [("A ", "a")]),
    (
        "double",
        DEFAULT_RULES,
        [(nan, nan), (inf, inf), (0.0, -0.0)],
        [(1.0, 1.0000001), (inf, -inf)],
    ),
    (
        "double",
        make_tolerance_rules(0),
        [(1.0, 1.0), (0.0, -0.0)],
        [(1.0, 1.0000001), (inf, inf), (nan, nan)],
    ),
    (
        "double",
        make_tolerance_rules(0.001),
        [(10.0, 10.00001)],
        [(-inf, -inf), (1e308, -1e308)],
    ),
    ("float", make_tolerance_rules(0.5), [(1.0, 1.5)], [(1.0, 1.75)]),
    (
        "decimal(10,3)",
        make_tolerance_rules(0.001),
        [(D(10), D("10.001"))],
        [(D(10), D("10.002"))],
    ),
    (
        "decimal(10,3)",
        make_tolerance_rules(0.0019),
        [(D(10), D("10.001"))],
        [(D(10), D("10.002"))],
    ),
    (
        "decimal(10,3)",
        make_tolerance_rules(1e-05),
        [(D(10), D(10))],
        [(D(10), D("10.001"))],
    ),
    ("decimal(10,3)", make_tolerance_rules(1e300), [(D(9999999), D(-9999999))], []),
    (
        "decimal(38,10)",
        make_tolerance_rules(0.0001),
        [(D(-1), D("-0.9999"))],
        [(D(0), D("0.0001000001"))],
    ),
    (
        "decimal(38,10)",
        make_tolerance_rules(1),
        [(MAX_DECIMAL, MAX_DECIMAL)],
        [(MAX_DECIMAL, MAX_DECIMAL.copy_negate())],
    ),
    (
        "decimal(38,0)",
        make_tolerance_rules(1),
        [(D(10**37), D(10**37 + 1))],
        [(D(9 * 10**37), D(-9 * 10**37))],
    ),
    (
        "bigint",
        make_tolerance_rules(0.1),
        [(5, 5)],
        [(2**63 - 1, -1), (2**63 - 1, 2**63 - 2), (-(2**63), 0)],
    ),
    (
        "bigint",
        make_tolerance_rules(1),
        [(2**63 - 1, 2**63 - 2)],
        [(2**63 - 1, -(2**63))],
    ),
    ("int", make_tolerance_rules(2), [(1, 3)], [(1, 4), (2**31 - 1, -(2**31))]),
    ("boolean", make_tolerance_rules(5), [(True, True)], [(True, False)]),
    ("binary", IGNORE_CASE_RULES, [(b"", b"")], [(b"a ", b"a"), (b"A", b"a")]),
    (
        "timestamp_ntz",
        make_tolerance_rules(5),
        [(NOON, NOON)],
        [(NOON, NOON + timedelta(microseconds=1))],
    ),
    (
        "interval day to second",
        make_tolerance_rules(5),
        [(timedelta(1),) * 2],
        [(timedelta(1), timedelta(2))],
    ),
    (
        "array<string>",
        IGNORE_CASE_RULES,
        [([None], [None])],
        [(["a "], ["a"]), (["a", "b"], ["b", "a"])],
    ),
    (
        "array<double>",
        make_tolerance_rules(5),
        [([], [])],
        [([1.0], [2.0]), ([], [None])],
    ),
    (
        "struct<a: int>",
        make_tolerance_rules(5),
        [({"a": None}, {"a": None})],
        [({"a": 1}, {"a": 2})],
    ),
    (
        "map<string, int>",
        DEFAULT_RULES,
        [({"a": 1, "b": 2}, {"b": 2, "a": 1})],
        [({"a": 1}, {"a": 2})],
    ),
    ("array<struct<m: map<int, int>>>", DEFAULT_RULES, [REORDERED_MAPS], []),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("kind", "rules", "agreeing", "differing"), CASES)
def test_values_differ(spark, ansi, kind, rules, agreeing, differing):
    sample_value = (agreeing + differing)[0][0]
    cases = [(*pair, False) for pair in [*agreeing, (None, None)]]
    cases += [(*pair, True) for pair in [*differing, (sample_value, None)]]
    cases += [(right, left, expected) for left, right, expected in cases]
    pairs_df = make_df(spark, f"l {kind}, r {kind}, expected boolean", *cases)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        is_different = values_differ(
            F.col("l"), F.col("r"), pairs_df.schema["l"].dataType, rules
        )
        assert (
            pairs_df.filter(~is_different.eqNullSafe(F.col("expected"))).collect() == []
        )


def test_fingerprint_distinguishes_null_positions(spark):
    df = make_df(
        spark,
        "a string, b string, c array<string>",
        ("x", None, None),
        (None, "x", None),
        (None, None, ["x", None]),
        (None, None, [None, "x"]),
        (None, None, []),
        (None, None, None),
    )
    hashes_df = df.select(fingerprint((F.col(f.name), f.dataType) for f in df.schema))
    assert hashes_df.distinct().count() == 6


def test_format_as_string(spark):
    schema = "a decimal(16,4), b timestamp_ntz, c binary, d struct<x: int>, e string"
    df = make_df(
        spark,
        schema,
        (D("-0.5"), datetime(2025, 3, 30, 2, 30), b"\1", {"x": None}, None),
    )
    formatted = df.select(
        [format_as_string(F.col(f.name), f.dataType) for f in df.schema]
    ).first()
    assert tuple(formatted) == (
        "-0.5000",
        "2025-03-30 02:30:00.000000",
        "01",
        '{"x":null}',
        None,
    )
