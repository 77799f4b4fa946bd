"""Skew-resistant operators match native windows and joins and distribute hot keys across tasks."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    LARGE_TABLE_CONF,
    assert_rows_equal,
    get_executed_plan,
    make_df,
    settings,
)
from tieout.distributed import ordering
from tieout.distributed.joins import BROADCAST_ROWS, join_lookup, filter_by_keys
from tieout.distributed.ordering import (
    take_ordered_per_group,
    max_measure,
    min_measure,
    take_ordered,
    numbered,
    add_running_aggregates,
    sum_measure,
)
from tieout.frames import null_safe_join
from tieout.session import get_shuffle_partitions


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: about half the rows share one key and a quarter have a null key."""
    rng = Random(0)
    groups = [*["hot"] * 20, *[None] * 10, *"abcdevwxyz"]
    values = [None, *range(-50, 50)]
    records = [(rng.choice(groups), n, rng.choice(values)) for n in range(2000)]
    return make_df(spark, "g string, n int, v int", *rng.sample(records, len(records)))


def largest_task_share(df) -> float:
    # Collect all columns so that column pruning cannot remove the steps that compute them.
    partition_ids = [
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.mark.parametrize("group", [["g"], []])
@pytest.mark.parametrize("direction", [F.asc, F.desc])
def test_running_aggregates_match_window_functions(rows, group, direction):
    value = F.col("v")
    measures = {
        "sum": sum_measure(value),
        "high": max_measure(value),
        "low": min_measure(value),
    }
    actual_df = add_running_aggregates(rows, group, [direction("n")], **measures)
    window = Window.partitionBy(*group).orderBy(direction("n"))
    frames = [
        window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 1 << 63)
    ]
    sums = [F.coalesce(F.sum(value).over(frame), F.lit(0)) for frame in frames]
    extremes = [
        agg_func(value).over(frame) for agg_func in (F.max, F.min) for frame in frames
    ]
    assert_rows_equal(actual_df, rows.select("*", *sums, *extremes).collect())


@pytest.mark.parametrize("limit", [1, 60, 200_000])
def test_take_ordered_per_group_matches_row_number_window(rows, limit):
    row_number = F.row_number().over(Window.partitionBy("g").orderBy("v", "n"))
    group_size = F.count("*").over(Window.partitionBy("g"))
    expected_df = rows.select("*", row_number.alias("place"), group_size).filter(
        F.col("place") <= limit
    )
    assert_rows_equal(
        take_ordered_per_group(rows, ["g"], ["v", "n"], limit), expected_df.collect()
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
@pytest.mark.parametrize("table_rows", [None, 4, BROADCAST_ROWS + 1])
def test_lookup_matches_join_and_broadcasts_only_known_small_tables(
    spark, rows, how, table_rows
):
    lookup_df = make_df(
        spark, "g string, label int", ("hot", 1), (None, 2), ("a", 3), ("unused", 4)
    )
    actual_df = join_lookup(
        rows, lookup_df, ["g"], spread_by=["n"], how=how, table_rows=table_rows
    )
    assert_rows_equal(actual_df, null_safe_join(rows, lookup_df, ["g"], how).collect())
    assert ("Broadcast" in get_executed_plan(actual_df)) == (table_rows == 4)


def test_hot_key_is_distributed_across_partitions(spark):
    skewed_df = spark.range(20_000).withColumn("g", F.lit("hot")).repartition(4)
    lookup_df = make_df(spark, "g string, label int", ("hot", 1))
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert largest_task_share(numbered(skewed_df, ["g"], ["id"])) < 0.2
        assert (
            largest_task_share(
                join_lookup(skewed_df, lookup_df, ["g"], spread_by=["id"])
            )
            < 0.2
        )


def test_global_row_numbering_produces_balanced_partitions(spark):
    ranked_df = numbered(spark.range(80_000, numPartitions=4), [], ["id"])
    assert largest_task_share(ranked_df) < 1.5 / get_shuffle_partitions(spark)


def test_filter_by_keys_keeps_hot_key_duplicates_distributed(spark):
    skewed_df = spark.range(8000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, NULL) AS k"
    )
    keys_df = skewed_df.groupBy("k").count().filter("k IS NULL OR k < 4000")
    actual_df = filter_by_keys(skewed_df, keys_df, ["k"], weight=F.col("count"))
    assert_rows_equal(actual_df, skewed_df.filter("k IS NULL OR k < 4000").collect())
    assert largest_task_share(actual_df) < 0.2


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_avoids_shuffle_for_small_input(spark, rows, how):
    lookup_df = make_df(
        spark, "g string, label int", ("hot", 1), (None, 2), ("unused", 4)
    )
    actual_df = join_lookup(
        rows, lookup_df, ["g"], spread_by=["n"], how=how, row_count=rows.count()
    )
    assert_rows_equal(actual_df, null_safe_join(rows, lookup_df, ["g"], how).collect())
    assert "hashpartitioning" not in get_executed_plan(actual_df)


@pytest.mark.parametrize("limit", [1, 150, 1999, 5000])
def test_take_ordered_with_large_limit_matches_sort_and_limit(rows, monkeypatch, limit):
    monkeypatch.setattr(ordering, "SHORTLIST_ROWS", 0)
    expected = rows.orderBy("g", "n").limit(limit).collect()
    assert_rows_equal(take_ordered(rows, ["g", "n"], limit), expected)


def test_take_ordered_drops_no_rows_with_biased_sample(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SHORTLIST_ROWS", 0)
    # With a limit of 400, all of these ids are sampled, so the estimated cutoff is far too low.
    biased_df = spark.range(4000).filter("pmod(xxhash64(id), 4) = 0")
    assert_rows_equal(
        take_ordered(biased_df, ["id"], 400),
        biased_df.orderBy("id").limit(400).collect(),
    )
