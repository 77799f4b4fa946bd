"""Test that base quality metrics are exact and the likelihood ratio detects low-quality text."""

import re
from collections import Counter
from math import log

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_document_texts,
    split_words,
)
from tests.support import assert_rows_equal, get_executed_plan
from tieout.llm import jobs
from tieout.llm.documents import sample_labelled_documents
from tieout.llm.quality import COUNT_COLUMNS, VERDICT_COLUMNS, QualityModel, fit_quality


def brute_force_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    counts = (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)


def test_quality_job_metrics_match_brute_force(spark, medium):
    scored_df = jobs.quality_verdicts(spark, medium.folder)
    expected = [
        (doc_id, *brute_force_quality_metrics(text))
        for doc_id, text in read_document_texts(medium).items()
    ]
    assert_rows_equal(
        scored_df.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected
    )
    assert scored_df.where("base_failed AND kept").isEmpty()
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(scored_df))


def test_handles_edge_cases_with_empty_trusted_corpus(spark):
    boundary_text = f"a b c d e {generate_text(1, 40)} a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        "<b> #1 a|b",
        boundary_text,
        boundary_text,
        generate_text(2, 200_000, 30),
    ]
    texts += [generate_text(n, n, vocabulary=3) for n in range(60)]
    ids = [None, *(n // 2 for n in range(len(texts)))]
    docs = documents(spark, texts, ids, clashing=True)
    model = fit_quality(docs, docs.limit(0), buckets=64)
    scored_df = model.judge(docs.selectExpr("*", "'old' AS kept"))
    assert scored_df.columns == [*docs.columns, *VERDICT_COLUMNS]
    expected = [
        (doc_id, *(metrics := brute_force_quality_metrics(text)), not metrics[-1], 0.0)
        for doc_id, text in zip(ids, texts)
    ]
    assert_rows_equal(scored_df.select("doc_id", *VERDICT_COLUMNS), expected)
    assert_rows_equal(
        model.filter(docs), scored_df.where("kept").drop(*VERDICT_COLUMNS).collect()
    )
    empty_df = documents(spark, [])
    assert fit_quality(empty_df, empty_df, buckets=64).judge(empty_df).isEmpty()


def test_scores_match_manual_calculation_and_threshold_is_inclusive(spark):
    trusted_df = documents(spark, ["good words"])
    docs = documents(spark, ["good words", "bad words"])
    scores = (
        fit_quality(docs, trusted_df, smoothing=1)
        .judge(docs)
        .orderBy("doc_id")
        .collect()
    )
    # "words" is equally frequent in both corpora. The other unigram and the bigram each have an
    # expected count of 0.5.
    expected = [2 / 3 * log(2 / 1.5), 2 / 3 * log(1 / 1.5)]
    assert [row.score for row in scores] == pytest.approx(expected, abs=1e-3)
    valid_df = documents(spark, [generate_text(1, 20)])
    assert [
        QualityModel((-500,), threshold).filter(valid_df).count()
        for threshold in (-0.5, -0.499)
    ] == [1, 0]


def test_model_separates_high_and_low_quality_on_holdout_set(spark, large):
    docs = jobs.read_documents(spark, large.folder)
    labels_df = jobs.read_labels(spark, large.folder)
    trusted_df = sample_labelled_documents(
        docs, labels_df.where("quality = 1 AND doc_id % 3 > 0"), 2000
    )
    holdout_df = docs.join(labels_df.where("doc_id % 3 = 0"), "doc_id")
    scored_df = fit_quality(docs, trusted_df).judge(holdout_df).where("NOT base_failed")
    pass_rates = (
        scored_df.select("quality", "kept").toPandas().groupby("quality").kept.mean()
    )
    assert pass_rates[1] >= 0.995 and pass_rates[0] <= 0.05
