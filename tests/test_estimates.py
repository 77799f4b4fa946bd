"""Tests that estimates and samples are deterministic and within their error bounds."""

from collections import Counter, defaultdict
from math import sqrt

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_rows_equal, make_df, make_keyed_definition
from tieout import compare
from tieout.analysis.estimates import (
    estimate_match_rate,
    estimate_overlap,
    sketch_table,
)
from tieout.jobs import estimates
from tieout.jobs.backoffice import LINES, BackOffice
from tieout.jobs.backoffice_sql import LINES as LINE_PAIRS
from tieout.jobs.evidence import evidence_sample
from tieout.jobs.evidence_sql import COMPARISON_SUMMARY
from tieout.operators.ranges import find_mismatched_ranges
from tieout.reports.selection import sample_exceptions

on_all_tables = pytest.mark.parametrize(
    "tables", ["large", "odd", "empty"], indirect=True
)


@on_all_tables
def test_overlap_is_estimated_within_one_percent(spark, tables):
    (exact,) = tables.query(COMPARISON_SUMMARY)
    union_keys = exact.left_total + exact.right_only
    estimate = estimates.approx_overlap(spark, tables.folder).first()
    assert estimate[:2] == (exact.left_total, exact.right_total)
    expected = (union_keys, exact.matched_keys, exact.exact_matches)
    assert estimate[2:5] == pytest.approx(expected, abs=0.01 * union_keys)
    assert 0 <= estimate.exact_matches <= estimate.matched_keys <= estimate.union_keys
    assert estimate.exact_match_rate == (
        estimate.exact_matches / estimate.union_keys if union_keys else 1
    )


def test_sketches_are_bounded_and_do_not_depend_on_partitioning(spark):
    def compute_estimate(num_partitions):
        input_dfs = [
            spark.range(start, start + 600_000, 1, num_partitions)
            for start in (0, 400_000)
        ]
        sketches = [sketch_table(df, make_keyed_definition("id")) for df in input_dfs]
        assert len(sketches[0].first()["keys"]) < 600_000
        return estimate_overlap(*sketches).first()

    estimate = compute_estimate(1)
    assert estimate == compute_estimate(7) and estimate.matched_keys == pytest.approx(
        200_000, abs=10_000
    )


def test_rejects_sketches_with_different_columns(spark):
    sketches = [
        sketch_table(make_df(spark, schema), make_keyed_definition("id"))
        for schema in ("id int", "id int, a int")
    ]
    with pytest.raises(PySparkException, match="different columns"):
        estimate_overlap(*sketches).collect()


@on_all_tables
def test_distinct_counts_are_estimated_within_three_percent(spark, tables):
    actual_rows = estimates.approx_distinct_counts(spark, tables.folder).collect()
    assert len(actual_rows) == 10
    for row in actual_rows:
        for side in ("left", "right"):
            count_exprs = f"count(*) - count({row[0]}) AS nulls, count(DISTINCT {row[0]}) AS different"
            (exact,) = tables.query(f"SELECT {count_exprs} FROM lines_{side}")
            assert row[f"{side}_nulls"] == exact.nulls
            assert row[f"{side}_distinct"] == pytest.approx(exact.different, rel=0.03)


@on_all_tables
def test_gap_quantiles_are_observed_values_within_rank_error(spark, tables):
    gaps_by_currency = dict(tables.query("""
            SELECT l.currency, list_sort(list(abs(l.amount - r.amount))) AS gaps
            FROM lines_left l JOIN lines_right r USING (order_id, line_number)
            WHERE l.amount <> r.amount GROUP BY ALL"""))
    actual_rows = estimates.approx_gap_quantiles(spark, tables.folder).collect()
    assert len(actual_rows) == len(gaps_by_currency)
    for row in actual_rows:
        gaps = gaps_by_currency[row.currency]
        assert (row.pair_count, row.max_gap) == (len(gaps), gaps[-1])
        for quantile, value in zip((0.5, 0.9, 0.99), row[2:5]):
            ranks = [rank for rank, gap in enumerate(gaps, 1) if gap == value]
            rank_errors = [abs(rank - quantile * len(gaps)) for rank in ranks]
            assert min(rank_errors) <= 1 + 0.001 * len(gaps)


def test_sampled_match_rate_is_accurate_and_order_independent(spark, large, empty):
    (exact,) = large.query(COMPARISON_SUMMARY)
    expected_keys = 0.05 * (exact.left_total + exact.right_only)
    sampled_keys, matches, rate, margin = estimate = estimates.sampled_match_rate(
        spark, large.folder
    ).first()
    assert sampled_keys == pytest.approx(expected_keys, abs=4 * sqrt(expected_keys))
    assert (
        rate
        == matches / sampled_keys
        == pytest.approx(exact.exact_match_rate, abs=2 * margin)
    )
    assert margin == pytest.approx(1.96 * sqrt(rate * (1 - rate) / sampled_keys))
    repartitioned_dfs = [
        df.repartition(5, "sku") for df in BackOffice(spark, large.folder).sides(LINES)
    ]
    assert estimate_match_rate(*repartitioned_dfs, LINES, one_in=20).first() == estimate
    assert_rows_equal(
        estimates.sampled_match_rate(spark, empty.folder), [(0, 0, None, None)]
    )


@pytest.mark.parametrize("tables", ["medium", "odd"], indirect=True)
def test_stratified_sample_has_distinct_keys_and_is_order_independent(spark, tables):
    keys_by_group = defaultdict(set)
    samples_by_group = defaultdict(dict)
    for status, channel, *key in tables.query(f"""
            WITH {LINE_PAIRS} SELECT key_status, if(l.here, l.channel, r.channel) AS channel,
                order_id, line_number FROM lines WHERE key_status <> 'matching'"""):
        keys_by_group[status, channel].add(tuple(key))
    sample = evidence_sample(spark, tables.folder).collect()
    for status, channel, rank, *key, group_size in sample:
        assert group_size == len(keys_by_group[status, channel])
        samples_by_group[status, channel][tuple(key)] = rank
    for group, members in keys_by_group.items():
        assert samples_by_group[group].keys() <= members
        assert sorted(samples_by_group[group].values()) == list(
            range(1, min(25, len(members)) + 1)
        )
    input_dfs = BackOffice(spark, tables.folder).sides(LINES)
    repartitioned_dfs = [df.repartition(5, "sku") for df in input_dfs]
    assert_rows_equal(
        sample_exceptions(compare(*repartitioned_dfs, LINES), ["channel"], 25), sample
    )


def test_sample_is_uniform_across_key_range(spark):
    result = compare(
        spark.range(100_000),
        spark.range(0),
        make_keyed_definition("id"),
        enforced_key=True,
    )
    decile_counts = Counter(
        row.id // 10_000 for row in sample_exceptions(result, [], 2000).collect()
    )
    assert all(
        decile_counts[decile] == pytest.approx(200, abs=55) for decile in range(10)
    )


def test_checksums_detect_values_swapped_between_rows_or_columns(spark):
    schema = "id int, a string, b string"
    left = make_df(
        spark, schema, (-1, "x", None), (4, "p", "q"), (5, "r", "s"), (9, "t ", None)
    )
    right = make_df(
        spark, schema, (-1, None, "x"), (4, "r", "s"), (5, "p", "q"), (9, "t", None)
    )
    mismatched_df = find_mismatched_ranges(
        left, right, make_keyed_definition("id"), [4, 16]
    )
    assert_rows_equal(
        mismatched_df, [(16, -16, 1, 1), (16, 0, 3, 3), (4, -4, 1, 1), (4, 4, 2, 2)]
    )
    with pytest.raises(ValueError, match="multiple"):
        find_mismatched_ranges(left, right, make_keyed_definition("id"), [4, 6])
    with pytest.raises(ValueError, match="tolerance"):
        find_mismatched_ranges(
            left, right, make_keyed_definition("id", numeric_tolerance=1), [4]
        )


def test_checksums_do_not_normalize_keys(spark):
    left, right = (
        make_df(spark, "id int, code string", (1, code)) for code in ("a", "a ")
    )
    assert_rows_equal(
        find_mismatched_ranges(left, right, make_keyed_definition("id", "code"), [4]),
        [(4, 0, 1, 1)],
    )
