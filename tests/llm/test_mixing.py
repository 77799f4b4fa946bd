"""Test that source mixing meets its targets, both overall and in every prefix of the stream."""

from collections import Counter

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal, make_df, settings
from tieout.llm import jobs, jobs_sql
from tieout.llm.mixing import plan_mix


def make_corpus(spark, **doc_counts_by_source):
    sources = [
        name for name, count in doc_counts_by_source.items() for _ in range(count)
    ]
    rows = [
        (n, generate_text(n, 10), None if name == "null" else name)
        for n, name in enumerate(sources)
    ]
    return make_df(spark, "doc_id bigint, text string, source string", *rows)


def weights(spark, *rows):
    return make_df(spark, "source string, weight double", *rows)


def test_redistributes_excess_budget_from_capped_sources(spark):
    docs = make_corpus(spark, big=170, small=14, tiny=1, null=10, unwanted=5)
    weights_df = weights(
        spark, ("big", 1.0), ("small", 1.0), ("tiny", 5.0), (None, 0.1), ("none", 9.0)
    )
    mix = plan_mix(docs, weights_df)
    # "small" exceeds its cap only after receiving part of the excess budget from "tiny".
    targets = {
        "big": 1550 / 1.1,
        "small": 420,
        "tiny": 30,
        None: 155 / 1.1,
        "unwanted": 0,
    }
    sources = mix.sources().collect()
    assert {row.source: row.target for row in sources} == pytest.approx(targets)
    assert all(abs(row.taken - row.target) <= 10 for row in sources)
    copies = Counter({row.doc_id: row.copies for row in mix.shares().collect()})
    assert Counter(row.doc_id for row in mix.documents().collect()) == copies
    assert Counter(row.doc_id for row in mix.stream.collect()) == copies
    assert copies.total() == 200 and max(copies.values()) == 3


def test_every_stream_prefix_matches_target_proportions(spark):
    mix = plan_mix(
        make_corpus(spark, a=100, b=100),
        weights(spark, ("a", 1.0), ("b", 3.0)),
        budget=1205,
    )
    word_counts = Counter()
    for row in sorted(mix.stream.collect(), key=lambda row: row.words_before):
        assert row.words_before == word_counts.total()
        word_counts[row.source] += row.size
        assert abs(word_counts["a"] - word_counts.total() / 4) <= 10
    assert word_counts.total() == 1200


def test_source_mix_job_approximates_targets_and_is_deterministic(spark, medium):
    mixed_df = jobs.source_mix(spark, medium.folder)
    targets_df = mixed_df.select("doc_id", "size", "source_size", "target")
    medium.assert_states(jobs_sql.MIX_TARGETS, targets_df)
    mixed_pdf = mixed_df.toPandas()
    sources = mixed_pdf.groupby("source").agg({"taken": "sum", "target": "max"})
    assert ((sources.taken - sources.target).abs() <= mixed_pdf["size"].max()).all()
    assert (
        0 <= mixed_pdf["size"].sum() - mixed_pdf.taken.sum() < mixed_pdf["size"].max()
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows_equal(jobs.source_mix(spark, medium.folder), mixed_df.collect())


def test_handles_edge_cases_when_budget_exceeds_available_words(spark):
    texts = [*EDGE_CASE_TEXTS, "x", generate_text(1, 100_000)]
    ids = [*range(len(EDGE_CASE_TEXTS)), 3, None]
    docs = documents(spark, texts, ids, clashing=True)
    assert_rows_equal(
        jobs.cyclic_weights(docs), [("s0", 1), ("s1", 2), ("s2", 3), (None, 1)]
    )
    mix = plan_mix(docs, jobs.cyclic_weights(docs), budget=10**9, max_epochs=2)
    expected = [(doc_id, len(split_words(text)), 2) for doc_id, text in zip(ids, texts)]
    assert_rows_equal(mix.shares().select("doc_id", "size", "copies"), expected)
    assert mix.documents().columns[3:] == CONFLICTING_COLUMN_NAMES
    assert_rows_equal(mix.documents(), docs.collect() * 2)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    docs = documents(spark, texts)
    mix = plan_mix(docs, jobs.cyclic_weights(docs))
    assert_rows_equal(mix.shares().select("target", "taken"), [(0.0, 0)] * len(texts))
    assert mix.documents().isEmpty()
