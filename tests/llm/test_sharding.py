"""Tests for exact shard sizes and uniform random shuffling."""

from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows_equal, get_executed_plan
from tieout.llm import jobs, jobs_sql
from tieout.llm.sharding import (
    RANK_BITS,
    CommunicationMatrix,
    hypergeometric,
    shuffle_into_shards,
)


def assert_balanced_shards(sharded_df, num_shards):
    positions = sharded_df.select("shard", "slot").collect()
    assert sorted(positions) == sorted(
        (n % num_shards, n // num_shards) for n in range(len(positions))
    )


def test_job_preserves_all_rows_with_single_exchange(spark, medium):
    sharded_df = jobs.shuffled_shards(spark, medium.folder)
    medium.assert_states(
        jobs_sql.STORED_SIZES, sharded_df.select("doc_id", "size", "text_crc32")
    )
    assert_balanced_shards(sharded_df, 24)
    assert get_executed_plan(sharded_df).count("Exchange") == 1
    assert (
        max(abs(sharded_df.corr("doc_id", column)) for column in ("shard", "slot"))
        < 0.15
    )


@pytest.mark.parametrize("shards", [1, 5, 100])
def test_sharding_preserves_edge_case_and_duplicate_rows(spark, shards):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000), *["same"] * 40]
    docs_df = documents(
        spark, texts, [None, *range(len(EDGE_CASE_TEXTS)), *[7] * 40], clashing=True
    )
    sharded_df = shuffle_into_shards(docs_df.selectExpr("*", "'old' AS shard"), shards)
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    assert_rows_equal(sharded_df.drop("shard", "slot"), docs_df.collect())
    assert_balanced_shards(sharded_df, shards)


def test_shuffle_is_deterministic_per_seed_and_handles_empty_input(spark):
    df = spark.range(200, numPartitions=4)
    baseline, same_seed, other_seed = (
        sorted(shuffle_into_shards(df, 3, seed).collect()) for seed in (1, 1, 2)
    )
    assert baseline == same_seed != other_seed
    assert shuffle_into_shards(df.limit(0), 3).count() == 0


def test_every_permutation_is_equally_likely():
    origins = [
        (source_partition << RANK_BITS) + rank
        for source_partition, rank in [(0, 0), (2, 0), (2, 1), (3, 0)]
    ]
    permutation_counts = Counter()
    for seed in range(4800):
        matrix = CommunicationMatrix(
            np.array([0, 1, 1, 3, 4]), np.array([[1, 1], [2, 0]]), seed
        )
        batches = matrix.deal([pa.record_batch({"origin": origins})])
        positions = [
            position
            for _, partitions, _, _, sort_keys in batches
            for position in zip(partitions, sort_keys)
        ]
        permutation_counts[tuple(row for _, row in sorted(zip(positions, "abcd")))] += 1
    # Chi-squared test: with 23 degrees of freedom, a statistic above 50 has p < 0.001.
    assert (
        sum(
            (permutation_counts[order] - 200) ** 2 / 200
            for order in permutations("abcd")
        )
        < 50
    )


def test_hypergeometric_mean_and_variance_for_counts_over_one_billion():
    rng = np.random.default_rng(0)
    counts = np.array([10**12, 3 * 10**12])
    samples = np.array([hypergeometric(rng, counts, 2 * 10**12) for _ in range(2000)])
    assert (samples.sum(axis=1) == 2 * 10**12).all()
    assert samples[:, 0].mean() == pytest.approx(10**12 / 2, rel=1e-6)
    assert samples[:, 0].var() == pytest.approx(3 / 16 * 10**12, rel=0.1)


@pytest.mark.parametrize("origin", [2, 1 << RANK_BITS])
def test_rejects_row_missing_from_partition_counts(origin):
    matrix = CommunicationMatrix(np.array([0, 2]), np.array([[2]]), 0)
    with pytest.raises(RuntimeError, match="partitions changed"):
        list(matrix.deal([pa.record_batch({"origin": [0, origin]})]))
