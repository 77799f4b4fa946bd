"""Test that packed sequences and token files preserve token ids exactly, with little padding."""

import json
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_document_texts,
)
from tests.support import assert_rows_equal
from tieout.llm import jobs
from tieout.llm.packing import SumOfSquaresPacker, pack_documents
from tieout.llm.token_files import (
    BestFitPacker,
    load_matrix,
    extract_pieces,
    write_token_matrices,
)
from tieout.llm.tokens import CachingEncoder, token_pieces

TEXTS = [
    *EDGE_CASE_TEXTS,
    "x",
    "x",
    "a b c " * 5,
    " a" * 15,
    " a" * 31,
    generate_text(1, 5000),
]
IDS = [*range(len(EDGE_CASE_TEXTS)), 3, 3, None, 20, 21, 22]


@pytest.fixture(scope="module")
def form():
    return jobs.training_format()


@pytest.fixture(scope="module")
def tokenizer(form):
    return Tokenizer.from_file(form.tokenizer_file)


@pytest.fixture(scope="module")
def encoder(form):
    return CachingEncoder(Path(form.tokenizer_file).read_text())


def expected_pieces(tokenizer, form, docs):
    """Yield the expected (doc_id, piece, start, length, ids) rows for (doc_id, text) pairs."""
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, form.end_id]
        stops = range(len(ids), 0, -form.sequence_length)[::-1]
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            token_bytes = np.array(ids[start:stop], form.dtype).tobytes()
            yield doc_id, piece, start, stop - start, token_bytes


def sequence_lengths(placements):
    """Assert (sequence, offset, length) placements are contiguous and return sequence lengths."""
    lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == lengths[sequence]
        lengths[sequence] += length
    return list(lengths.values())


FRAGMENTS = [*" \n\t  　\x85'sa1!é€漢", "  ", "<|endoftext|>"]


@settings(deadline=None, max_examples=500, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding(form):
    nfkc_config = json.loads(Path(form.tokenizer_file).read_text()) | {
        "normalizer": {"type": "NFKC"}
    }
    tokenizer_json = json.dumps(nfkc_config)
    text = "ﬁve  ½ words"
    ids, _ = CachingEncoder(tokenizer_json).encode(pa.array([text]))
    assert ids.tolist() == Tokenizer.from_str(tokenizer_json).encode(text).ids


@pytest.mark.parametrize("capacity", [1, 7, 32])
@pytest.mark.parametrize("rule", [SumOfSquaresPacker, BestFitPacker])
def test_bin_selection_matches_brute_force(rule, capacity):
    def sum_of_squares_key(gap):
        gap_counts = Counter(gaps) - Counter([gap]) + Counter([gap - length])
        return (
            sum(count**2 for remaining, count in gap_counts.items() if remaining),
            gap,
        )

    packer, gaps, rng = rule(capacity), [], random.Random(capacity)
    for _ in range(400):
        length = rng.randint(1, capacity)
        candidates = {gap for gap in gaps if gap >= length}
        best_gap = min(
            candidates,
            key=sum_of_squares_key if rule is SumOfSquaresPacker else None,
            default=capacity,
        )
        sequence, offset = packer.place(length)
        gaps += [] if candidates else [capacity]
        assert gaps[sequence] == best_gap == capacity - offset
        gaps[sequence] -= length


def test_packing_job_is_lossless_with_low_padding(spark, medium, tokenizer, form):
    packed_df = jobs.packed_sequences(spark, medium.folder)
    pieces = expected_pieces(tokenizer, form, read_document_texts(medium).items())
    expected = [(*rest, zlib.crc32(ids)) for *rest, ids in pieces]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    lengths = sequence_lengths(
        packed_df.select("sequence_id", "offset", "length").collect()
    )
    assert max(lengths) <= 1024 and sum(lengths) >= 0.99 * 1024 * len(lengths)


def test_packing_edge_cases_is_independent_of_partitioning(spark, tokenizer, form):
    form = replace(form, sequence_length=16)
    docs = documents(spark, TEXTS, IDS, clashing=True)
    packed_df = pack_documents(docs, form, pieces_per_group=30)
    expected = expected_pieces(tokenizer, form, zip(IDS, TEXTS))
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        max(
            sequence_lengths(
                packed_df.select("sequence_id", "offset", "length").collect()
            )
        )
        == 16
    )
    assert_rows_equal(
        pack_documents(docs.repartition(5), form, pieces_per_group=30),
        packed_df.collect(),
    )


def test_token_matrices_round_trip_when_read_without_spark(
    spark, tokenizer, form, tmp_path
):
    form = replace(form, sequence_length=16, dtype="<u2")
    docs = documents(spark, TEXTS, IDS, clashing=True)
    matrices = write_token_matrices(
        docs, form, tmp_path / "ids", 8, pieces_per_group=30
    )
    actual = []
    for record in pq.read_table(tmp_path / "ids").to_pylist():
        ids, positions, offsets = load_matrix(record).values()
        assert (
            len(ids) <= 8
            and ids.shape[1] == 16
            and {*range(0, ids.size + 1, 16)} <= {*offsets}
        )
        for doc_id, start, lo, hi in zip(
            record["doc_ids"], record["starts"], offsets, offsets[1:]
        ):
            assert positions.ravel()[lo:hi].tolist() == list(range(hi - lo))
            actual += (
                []
                if start is None
                else [(doc_id, start, hi - lo, ids.ravel()[lo:hi].tobytes())]
            )
    expected = [
        (n, *rest) for n, _, *rest in expected_pieces(tokenizer, form, zip(IDS, TEXTS))
    ]
    assert Counter(actual) == Counter(expected)
    assert_rows_equal(
        extract_pieces(matrices).select("doc_id", "start", "length", "ids"), expected
    )


def test_token_matrices_job_is_lossless_with_low_padding(
    spark, medium, tokenizer, form
):
    pieces_df = jobs.token_matrices(spark, medium.folder)
    pieces = expected_pieces(
        tokenizer, replace(form, dtype="<u2"), read_document_texts(medium).items()
    )
    expected = [
        (doc_id, start, length, zlib.crc32(ids))
        for doc_id, _, start, length, ids in pieces
    ]
    assert_rows_equal(
        pieces_df.select("doc_id", "start", "length", "ids_crc32"), expected
    )
    rows = pieces_df.collect()
    placements = [
        ((piece.matrix_id, piece.row), piece.offset, piece.length) for piece in rows
    ]
    lengths = sequence_lengths(placements)
    assert sum(lengths) >= 0.99 * 1024 * len(lengths)


def test_handles_empty_input_and_rejects_too_narrow_dtype(spark, form, tmp_path):
    empty_df = documents(spark, [])
    assert pack_documents(empty_df, form).count() == 0
    assert (
        extract_pieces(write_token_matrices(empty_df, form, tmp_path / "ids")).count()
        == 0
    )
    with pytest.raises(ValueError, match="does not fit"):
        token_pieces(empty_df, replace(form, dtype="u1"))
