"""Test that the Jaccard similarity join has no false negatives or false positives."""

import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
    read_document_texts,
    split_words,
)
from tests.support import assert_rows_equal
from tieout.llm import jaccard, jobs, parcels, shingles
from tieout.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tieout.llm.prefixes import MAX_MATCHES, PrefixScheme


def shingle_set(text, shingle_size):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - shingle_size, 0) + 1) if words else []
    return frozenset(tuple(words[i : i + shingle_size]) for i in starts)


def find_similar_pairs(shingle_sets, threshold):
    return {
        (left_id, right_id): len(a & b) / len(a | b)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= Fraction(str(threshold)) * len(a | b)
    }


def brute_force_clusters(texts, config):
    shingle_sets = [shingle_set(text, config.words) for text in texts]
    labels = list(range(len(texts)))
    for left_id, right_id in find_similar_pairs(shingle_sets, config.threshold):
        low, high = sorted((labels[left_id], labels[right_id]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id])
        for doc_id in range(len(texts))
    ]


def make_near_duplicate_texts():
    texts = [mutate_text(generate_text(n % 2, 120), n, n % 9) for n in range(300)]
    # Add a transitive chain with dissimilar endpoints, and short texts differing by a few shingles.
    words = generate_text(7, 400).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 200, 4)]
    texts += [generate_text(n, 3 + n % 12, vocabulary=2) for n in range(80)]
    return texts + EDGE_CASE_TEXTS * 2


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(3, 0.9), SimilarityConfig(5, 0.8), SimilarityConfig(2, 0.5)],
)
def test_groups_match_brute_force(spark, monkeypatch, similarity):
    # Force this small input through the code paths for hot shingles, large clusters and long lists.
    monkeypatch.setattr(shingles, "COMMON_FROM", 100)
    monkeypatch.setattr(shingles, "MAX_COMMON_SHINGLES", 50)
    monkeypatch.setattr(parcels, "FAN_OUT", similarity.words)
    monkeypatch.setattr(jaccard, "TILE_ENTRIES", 16)
    monkeypatch.setattr(jaccard, "REACH_GROWTH", 12)
    monkeypatch.setattr(jaccard, "TRIAL_SHARE", 0.5)
    texts = make_near_duplicate_texts()
    groups_df = near_duplicate_groups(documents(spark, texts), similarity)
    assert_rows_equal(groups_df, brute_force_clusters(texts, similarity))


def test_pairs_match_brute_force(spark):
    texts = make_near_duplicate_texts()[200:]
    shingle_sets = [shingle_set(text, 3) for text in texts]
    is_first = [
        shingle_sets.index(doc_shingles) == i
        for i, doc_shingles in enumerate(shingle_sets)
    ]
    expected = [
        (left_id, right_id, similarity)
        for (left_id, right_id), similarity in find_similar_pairs(
            shingle_sets, 0.8
        ).items()
        if is_first[left_id] and (is_first[right_id] or similarity == 1)
    ]
    assert_rows_equal(
        similar_pairs(documents(spark, texts), SimilarityConfig(3, 0.8)), expected
    )


def test_near_duplicates_job_matches_brute_force(spark, small):
    expected = brute_force_clusters(
        list(read_document_texts(small).values()), SimilarityConfig(3, 0.9)
    )
    assert_rows_equal(jobs.near_duplicates(spark, small.folder), expected)


def test_deduplicates_at_threshold_with_null_and_duplicate_ids(spark):
    original = "a b c d e f g h i j"
    near_duplicate = "A B C D E F G H I"
    dissimilar = "k c d e f g h i j"
    texts = [
        near_duplicate,
        original,
        dissimilar,
        dissimilar,
        dissimilar,
        None,
        None,
        "z",
    ]
    ids = [2, 1, 3, 3, None, 4, 4, None]
    docs = documents(spark, texts, ids, clashing=True)
    deduplicated_df = drop_near_duplicates(docs, SimilarityConfig(1, 0.9))
    assert deduplicated_df.columns == docs.columns
    expected = [(1, original), (3, dissimilar), (4, None), (4, None), (None, "z")]
    assert_rows_equal(
        deduplicated_df.drop("source"),
        [(*row, *["extra"] * len(CONFLICTING_COLUMN_NAMES)) for row in expected],
    )


def test_long_texts_are_not_truncated(spark):
    long_text = generate_text(1, 200_000)
    texts = [
        long_text,
        mutate_text(long_text, 1, 100),
        long_text[:1_200_000] + generate_text(2, 60_000),
    ]
    assert_rows_equal(
        near_duplicate_groups(documents(spark, texts)),
        brute_force_clusters(texts, SimilarityConfig()),
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_prefix_is_extended_only_while_cost_decreases():
    scheme = PrefixScheme(Fraction(9, 10))
    assert scheme.choose_matches(1000, np.full(1000, 50)) == MAX_MATCHES
    assert scheme.choose_matches(1000, np.repeat([2, 1_000_000], [103, 897])) == 3
    assert scheme.choose_matches(1, np.array([2])) == 1
