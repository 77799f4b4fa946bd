"""Test that fingerprint anchors are exactly the closed syncmers, regardless of passage offset."""

import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows_equal, get_executed_plan
from tieout.llm.fingerprints import (
    Syncmers,
    fingerprint_to_hex,
    find_copied_passages,
    compare_neighbours,
    compare_revisions,
)


@pytest.mark.parametrize(
    "syncmers", [Syncmers(), Syncmers(k=7, s=2), Syncmers(k=2, s=1)]
)
def test_anchors_match_brute_force(spark, syncmers):
    k, s = syncmers.k, syncmers.s
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS[1:], generate_text(1, 1500), "exactly twenty-four long"],
    )
    hash_expr = f"hash(substr(binary(text), n + 1, {s}))"
    hashes = f"transform(sequence(0, octet_length(text)), n -> {hash_expr})"
    anchors_df = docs.select(
        "text", F.expr(hashes), syncmers.anchors(F.col("text"))["position"]
    )
    for text, hashes, positions in anchors_df.collect():
        windows = [hashes[i : i + k - s + 1] for i in range(len(text.encode()) - k + 1)]
        assert positions == [
            i
            for i, window in enumerate(windows)
            if min(window) in (window[0], window[-1])
        ]


def test_compare_neighbours_uses_one_shuffle_and_no_python_udfs(spark):
    texts = [generate_text(n // 2, 40) for n in range(61)]
    ids = [n * n - 50 for n in range(60)] + [2**63 - 1]
    result_df = compare_neighbours(documents(spark, texts[::-1], ids[::-1]))
    assert_rows_equal(
        result_df.select("doc_id", "next_text"), zip(ids, texts[1:] + texts[:1])
    )
    for row in result_df.collect():
        assert row.near_next == 1 if row.text == row.next_text else row.near_next < 0.05
    plan = get_executed_plan(result_df)
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow", plan)


def test_compare_neighbours_handles_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, "x", "x", generate_text(1, 100_000)]
    docs = documents(
        spark, texts, [*range(len(EDGE_CASE_TEXTS)), 50, 50, None], clashing=True
    )
    result_df = compare_neighbours(docs).withColumn(
        "fingerprint", fingerprint_to_hex(F.col("fingerprint"))
    )
    rows = result_df.collect()
    assert len(rows) == len(texts)
    assert len({row.fingerprint for row in rows}) == len({text or "" for text in texts})
    assert all(re.fullmatch("([0-9A-F]{8})+", row.fingerprint) for row in rows)
    assert sorted(row.doc_id for row in rows if row.near_next == 1) == [0, 50]
    assert [row.next_text for row in rows if row.doc_id is None] == [""]
    assert compare_neighbours(documents(spark, ["alone"])).first().near_next == 1
    assert compare_neighbours(documents(spark, [])).isEmpty()


def test_revision_similarity_approximates_retained_fraction(spark):
    docs = documents(spark, [generate_text(1, 4000)] * 5)
    revisions_df = docs.withColumns(
        {
            "fingerprint": Syncmers().fingerprint(F.col("text")),
            "cut": F.expr("nullif(right(text, int(length(text) * doc_id / 4)), '')"),
        }
    )
    similarities = [
        row.near_cut
        for row in compare_revisions(revisions_df, "cut").orderBy("doc_id").collect()
    ]
    assert similarities == pytest.approx([0, 0.25, 0.5, 0.75, 1], abs=0.03)


def test_find_copied_passages_identifies_source_document(spark):
    passage = generate_text(1, 60)
    num_bytes = len(generate_text(1, 60).encode())
    texts = [
        "-" * 7 + passage,
        generate_text(2, 50),
        "=" * 20 + passage + generate_text(3, 20),
        None,
        passage,
    ]
    (row,) = find_copied_passages(documents(spark, texts, [0, 1, 2, 3, None])).collect()
    assert (row.doc_id, row.origin_id, row.shift) == (2, 0, 13)
    assert 20 <= row.start < 40 and num_bytes < row.stop <= num_bytes + 20
