"""Tests for byte-exact repeated substring detection and the suffix index structure."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
    read_document_texts,
)
from tests.support import (
    LARGE_TABLE_CONF,
    assert_rows_equal,
    get_executed_plan,
    settings,
)
from tieout.llm import jobs, repeats
from tieout.llm.repeats import find_repeats, remove_repeats, repeated_spans
from tieout.llm.suffix_index import SuffixSampling, SuffixIndex
from tieout.storage.scratch import scratch_root


def brute_force_repeated_spans(texts, min_length=100):
    """Return the repeated byte spans of each text by tracking every window seen so far."""
    seen, spans = set(), []
    for text in texts:
        content = (text or "").encode()
        mask = bytearray(len(content))
        for start in range(len(content) - min_length + 1):
            if (window := content[start : start + min_length]) in seen:
                mask[start : start + min_length] = b"x" * min_length
            seen.add(window)
        spans.append([match.span() for match in re.finditer(b"x+", mask)])
    return spans


def make_texts_with_repeats():
    passage = generate_text(1, 40)
    page = generate_text(2, 200)
    texts = [
        f"{generate_text(n, 15)} {passage} {generate_text(-n, n % 7)}"
        for n in range(10, 60)
    ]
    texts += [mutate_text(page, n, n % 4) for n in range(20)] + [
        generate_text(3, 30) * 3,
        "ab" * 200,
    ]
    # Repeats of exactly 99 and 100 bytes, and one that only exists across a document boundary.
    digits = "".join(map(str, range(100, 300)))
    texts += [
        digits,
        f"<{digits[:99]}>",
        f"[{digits[200:300]}]",
        digits[400:460],
        digits[460:520],
    ]
    return texts + EDGE_CASE_TEXTS * 2


@pytest.mark.parametrize(
    "batches, hot", [(1, (500, 500)), (7, (500, 500)), (3, (1, 1))]
)
def test_spans_match_brute_force(spark, monkeypatch, batches, hot):
    monkeypatch.setattr(repeats, "HOT_STRETCHES", hot)
    texts = make_texts_with_repeats()
    shuffled_ids = random.Random(0).sample(range(len(texts)), len(texts))
    docs_df = documents(spark, [texts[n] for n in shuffled_ids], shuffled_ids)
    spans_df = find_repeats(docs_df, batches=batches).select("doc_id", "spans")
    assert_rows_equal(spans_df, enumerate(brute_force_repeated_spans(texts)))


def test_two_letter_alphabet_with_short_windows(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(150)]
    repeats_df = find_repeats(
        documents(spark, texts), SuffixSampling(min_length=13, depth=8), batches=2
    )
    assert_rows_equal(
        repeats_df.select("doc_id", "spans"),
        enumerate(brute_force_repeated_spans(texts, 13)),
    )


def test_finds_repeats_within_periodic_texts(spark):
    texts = [
        unit * times
        for unit in ("a", "bc", "\0de", "é")
        for times in (33, 51, 101, 102, 900)
    ]
    repeats_df = find_repeats(documents(spark, texts), batches=1)
    assert_rows_equal(
        repeats_df.select("doc_id", "spans"),
        enumerate(brute_force_repeated_spans(texts)),
    )


def test_long_text_is_searched_without_truncation(spark):
    long_text = generate_text(4, 70_000)
    texts = [long_text + long_text[250_000:270_000], long_text[-150:]]
    spans_df = find_repeats(documents(spark, texts), batches=1).select(
        "doc_id", "spans"
    )
    assert_rows_equal(spans_df, enumerate(brute_force_repeated_spans(texts)))


def test_job_matches_brute_force(spark, small):
    texts, expected = read_document_texts(small), []
    for (doc_id, text), spans in zip(
        texts.items(), brute_force_repeated_spans(texts.values())
    ):
        deduplicated = bytearray(text.encode())
        for start, stop in reversed(spans):
            del deduplicated[start:stop]
        size = len(text.encode())
        digest = hashlib.sha256(deduplicated).hexdigest()
        expected.append((doc_id, size, size - len(deduplicated), len(spans), digest))
    assert_rows_equal(jobs.repeated_passages(spark, small.folder), expected)


def test_remove_repeats_respects_utf8_boundaries_and_handles_edge_cases(spark):
    shared_passage = generate_text(5, 30)
    duplicate_text = generate_text(6, 30)
    # On each side of the passage, the two texts' adjacent characters share one of two UTF-8 bytes.
    texts = [
        f"ä{shared_passage}é",
        f"Ĥ{shared_passage}è",
        duplicate_text,
        duplicate_text,
        duplicate_text,
        None,
        "",
    ]
    docs_df = documents(spark, texts, [1, 2, 3, 3, None, 4, 5], clashing=True)
    deduplicated_df = remove_repeats(docs_df, batches=2)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(1, texts[0]), (2, "Ĥè"), (3, duplicate_text), (4, None), (5, "")]
    assert_rows_equal(
        deduplicated_df.drop("source"),
        [(*row, *["extra"] * len(CONFLICTING_COLUMN_NAMES)) for row in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(documents(spark, [])).count() == 0


def test_finds_repeats_incrementally_per_batch(spark):
    docs_df = documents(spark, make_texts_with_repeats()).selectExpr(
        "doc_id AS id", "binary(text) AS text"
    )
    expected = [
        (doc_id, spans)
        for doc_id, spans in enumerate(
            brute_force_repeated_spans(make_texts_with_repeats())
        )
        if spans
    ]
    with SuffixIndex(spark) as index:
        for batch_id in range(2):
            batch_df = docs_df.filter(f"id DIV 40 = {batch_id}")
            index.add(batch_df)
            spans_df = repeated_spans(docs_df, index, batch_df)
            assert_rows_equal(
                spans_df, [row for row in expected if row[0] // 40 == batch_id]
            )


def test_index_levels_join_without_shuffle(spark):
    texts_df = documents(spark, [generate_text(1, 99)] * 2).selectExpr(
        "doc_id AS id", "binary(text) AS text"
    )
    with settings(spark, LARGE_TABLE_CONF), SuffixIndex(spark) as index:
        for doc_id in range(2):
            index.add(texts_df.filter(F.col("id") == doc_id))
        older_level, newer_level = index._levels
        plan = get_executed_plan(older_level.side_by_side(newer_level, "full"))
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_index_levels_merge_in_powers_of_two_and_are_cleaned_up(spark):
    initial_names = scratch_root(spark).names()
    docs_df = documents(spark, [generate_text(n, 500) for n in range(7)])
    texts_df = docs_df.select(F.col("doc_id").alias("id"), F.col("text").cast("binary"))
    with SuffixIndex(spark) as index:
        for batch_id in range(7):
            index.add(texts_df.filter(F.col("id") == batch_id))
        sizes = index.level_sizes()
        assert [round(size / (sum(sizes) / 7)) for size in sizes] == [4, 2, 1]
        assert index.matches().isEmpty()
    assert [name for name in scratch_root(spark).names() if "library" not in name] == [
        name for name in initial_names if "library" not in name
    ]
