"""Tests that token counts match the SentencePiece unigram encoder."""

import os
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_document_texts,
)
from tests.support import assert_rows_equal
from tieout.llm import jobs
from tieout.llm.token_counts import UnigramCounter, count_tokens

# Serialized protobuf fields for the "unigram" model type and the "unknown" piece type.
AS_UNIGRAM = b"\x12\x02\x18\x01"
AS_UNKNOWN = b"\x18\x02"


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def encoder(model_file):
    return SentencePieceProcessor(model_proto=model_file.read_bytes() + AS_UNIGRAM)


def make_unigram_model(scores: dict[str, float]) -> bytes:
    """Build a serialized synthetic unigram model without byte fallback pieces."""

    def serialize_piece(piece: str, score: float, extra_fields: bytes = b"") -> bytes:
        fields = b"\n%c%s\x15%s" % (
            len(piece.encode()),
            piece.encode(),
            struct.pack("<f", score),
        )
        return b"\n%c%s" % (len(fields + extra_fields), fields + extra_fields)

    pieces = b"".join(map(serialize_piece, scores, scores.values()))
    return serialize_piece("<unk>", 0, AS_UNKNOWN) + pieces + AS_UNIGRAM


def test_job_matches_sentencepiece_encoder(spark, medium, encoder):
    expected = [
        (doc_id, len(encoder.encode(text)))
        for doc_id, text in read_document_texts(medium).items()
    ]
    assert_rows_equal(jobs.token_counts(spark, medium.folder), expected)


def test_handles_edge_case_rows_and_long_text(spark, model_file, encoder):
    texts = [*EDGE_CASE_TEXTS, "x", "x", generate_text(1, 20_000)]
    ids = [*range(len(EDGE_CASE_TEXTS)), 3, 3, None]
    counts_df = count_tokens(documents(spark, texts, ids, clashing=True), model_file)
    assert_rows_equal(
        counts_df,
        [(doc_id, len(encoder.encode(text or ""))) for doc_id, text in zip(ids, texts)],
    )
    assert count_tokens(documents(spark, []), model_file).count() == 0


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=4),
        st.sampled_from([-1, -2, -3, -0.1, -7e4]),
        min_size=1,
    ),
    st.lists(st.text("abé ?", max_size=40), max_size=5),
)
def test_handles_score_ties_and_consecutive_unknown_characters(scores, texts):
    model = make_unigram_model(scores)
    encoder = SentencePieceProcessor(model_proto=model)
    assert UnigramCounter(model).count(texts).tolist() == [
        len(encoder.encode(t)) for t in texts
    ]
