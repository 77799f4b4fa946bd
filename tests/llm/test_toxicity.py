"""Tests for the toxicity classifier's held-out performance and absence of label leakage."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_df
from tieout.llm import jobs
from tieout.llm.toxicity import ngram_buckets, train_toxicity

# A made-up insult.
TOXIC_WORD = "grumbleweed"


def labels(spark, *rows):
    return make_df(spark, "doc_id bigint, toxic int", *rows)


def test_held_out_auc_recall_and_false_positive_rate(spark, large):
    scored_df = jobs.toxicity_scores(spark, large.folder).where("held_out")
    labeled_pdf = scored_df.join(
        jobs.read_labels(spark, large.folder), "doc_id"
    ).toPandas()
    toxic = labeled_pdf[labeled_pdf.toxic == 1]
    clean = labeled_pdf[labeled_pdf.toxic == 0]
    rank_sum = labeled_pdf.score.rank()[toxic.index].sum()
    assert (rank_sum - len(toxic) * (len(toxic) + 1) / 2) / (
        len(toxic) * len(clean)
    ) >= 0.97
    assert toxic.predicted.mean() >= 0.85 and clean.predicted.mean() <= 0.01


def test_held_out_labels_and_extra_columns_do_not_affect_scores(
    spark, medium, tmp_path
):
    flipped_label = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    flipped_labels_df = jobs.read_labels(spark, medium.folder).withColumn(
        "toxic", flipped_label
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    text_only_df = jobs.read_documents(spark, medium.folder).select("doc_id", "text")
    text_only_df.write.parquet(f"{tmp_path}/documents.parquet")
    scores_before, scores_after = (
        dict(jobs.toxicity_scores(spark, data_dir).select("doc_id", "score").collect())
        for data_dir in (medium.folder, tmp_path)
    )
    assert scores_after == pytest.approx(scores_before, abs=1e-4)


def test_flags_inflected_toxic_words_but_not_edge_case_rows(spark):
    train_texts = [
        generate_text(n, 30) + f" {TOXIC_WORD}" * (n % 4 == 0) for n in range(120)
    ] + [None]
    edge_case_labels = [(0, 0), (1, None), (None, 1)]
    labels_df = labels(
        spark, *[(n, int(n % 4 == 0)) for n in range(120)], *edge_case_labels
    )
    model = train_toxicity(documents(spark, train_texts, clashing=True), labels_df)
    test_texts = [
        f"You {TOXIC_WORD.upper()}S!",
        f"{'plain ' * 400_000}{TOXIC_WORD}",
        *EDGE_CASE_TEXTS,
        "x",
    ]
    ids = [-1, -2, None, *range(1, len(EDGE_CASE_TEXTS)), 3]
    scores = model.score(documents(spark, test_texts, ids, clashing=True)).collect()
    assert len(scores) == len(test_texts) and all(0 <= row.score <= 1 for row in scores)
    assert {row.doc_id for row in scores if row.score >= 0.5} == {-1, -2}
    assert model.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("rows", "score"), [([], 1 / 3), ([(0, 0), (1, 0)], 0.2), ([(0, 1), (1, 1)], 0.6)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, rows, score):
    docs_df = documents(spark, ["one text", "another", None])
    scored_df = train_toxicity(docs_df, labels(spark, *rows)).score(docs_df)
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 3)


def test_preserves_ngrams_across_chunk_boundaries():
    for length in range(2**20 - 12, 2**20, 3):
        assert (
            ngram_buckets("a" * length + "boundary").tolist()
            == ngram_buckets("a" * 9 + "boundary").tolist()
        )
