"""Test that each pipeline stage applies its transformation and retains clean documents."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, mutate_text, generate_text
from tests.support import make_df
from tieout.storage.scratch import materialize, scratch_root

CLEAN_TEXTS = [generate_text(n, 150, vocabulary=300) for n in range(60)]
# Synthetic low-quality texts that still pass the word count and repetition rules.
LOW_QUALITY_TEXTS = [
    generate_text(n, 150, vocabulary=20).replace(" ", "$$$ ") for n in range(10)
]
UNIQUE_TEXT = generate_text(100, 100, vocabulary=300)
PARTIAL_DUPLICATE_TEXT = f"{UNIQUE_TEXT}\n{CLEAN_TEXTS[2][:500]}"


@pytest.fixture
def folder(spark, tmp_path):
    label_rows = [(n, 1, 0) for n in range(0, 60, 2)] + [(None, None, None)]
    labels_df = make_df(spark, "doc_id bigint, quality int, toxic int", *label_rows)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_produces_expected_output(spark, folder):
    texts = [
        *CLEAN_TEXTS,
        PARTIAL_DUPLICATE_TEXT,
        CLEAN_TEXTS[0],
        mutate_text(CLEAN_TEXTS[1], 1, 1),
        *LOW_QUALITY_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    ids = [*range(len(texts)), 5, None]
    docs = documents(
        spark, [*texts, CLEAN_TEXTS[5], CLEAN_TEXTS[6]], ids, clashing=True
    )
    results = [docs.withColumn("n_chars", F.length("text").cast("bigint"))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])

    filtered, deduplicated, trimmed, mixed, packed = (
        df.collect() for df in results[1:]
    )
    assert Counter(row.doc_id for row in filtered) == Counter([*range(63), 5, None])
    assert sorted(row.doc_id for row in deduplicated) == list(range(61))
    assert {row.doc_id: row.text for row in trimmed} == dict(
        enumerate([*CLEAN_TEXTS, f"{UNIQUE_TEXT}\n"])
    )
    assert all(row.n_chars == len(row.text) for row in trimmed)
    source_counts = Counter(row.source for row in mixed)
    assert source_counts == pytest.approx({"s0": 10, "s1": 20, "s2": 30}, abs=1)
    first_piece_counts = Counter(row.doc_id for row in packed if row.piece == 0)
    assert first_piece_counts == Counter(row.doc_id for row in mixed)


def test_run_packs_with_low_padding_and_cleans_up_intermediate_data(spark, small):
    existing_names = set(scratch_root(spark).names())
    packed_df = corpus_pipeline.run(spark, small.folder)
    num_tokens, num_sequences = packed_df.agg(
        F.sum("length"), F.count_distinct("sequence_id")
    ).first()
    assert 0.95 < num_tokens / (1024 * num_sequences) <= 1
    new_names = set(scratch_root(spark).names()) - existing_names
    assert len([name for name in new_names if not name.startswith("library")]) == 1


def test_run_handles_empty_input(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
