"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tieout.llm.batches import (
    Batches,
    Columns,
    lengths_to_offsets,
    split_bytes,
    flatten_bytes,
    map_batches,
    split_text_batches,
    segment_indices,
)
from tieout.llm.documents import text_or_empty
from tieout.storage.files import Location

_BLOCK_BYTES = 4 << 20
_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 256
_BYTES_PER_TOKEN = 4
_EMPTY_BINARY_ARRAY = pa.array([], pa.large_binary())
_SPACE = 0x20
# The UTF-8 lead bytes that can begin a whitespace character.
_WHITESPACE_LEAD_BYTE_MASK = np.isin(
    np.arange(256), [*range(_SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)


@dataclass(frozen=True)
class TokenFormat:
    """Settings for encoding documents as token ids.

    ``tokenizer_file`` is a ``tokenizers`` library file on any file system that Spark can read.
    ``end_id`` is appended to each document. A sequence holds at most ``sequence_length`` ids, which
    are stored as the NumPy type ``dtype``.
    """

    tokenizer_file: str
    end_id: int
    sequence_length: int = 1024
    dtype: str = "<u4"

    def __post_init__(self) -> None:
        if self.sequence_length < 1:
            raise ValueError("sequence_length must be 1 or more")


def token_pieces(docs: DataFrame, token_format: TokenFormat) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and binary ``ids``.

    Only documents longer than a sequence are split. The first piece holds the remainder and all
    others are full, so nothing is truncated. A null or empty text yields only ``end_id``. Every
    input row is a separate document, regardless of its id. As in the tokenizer itself, a special
    token that appears literally in a text is encoded as that token.
    """
    spark = docs.sparkSession
    tokenizer_json = Location(spark, token_format.tokenizer_file).read_text()
    max_id = max(
        token_format.end_id, Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1
    )
    if max_id > np.iinfo(token_format.dtype).max:
        raise ValueError(f"the id {max_id} does not fit the type {token_format.dtype}")
    broadcast_json = spark.sparkContext.broadcast(tokenizer_json)

    def tokenize_partition(batches: Batches) -> Iterator[Columns]:
        encoder = None
        for block in split_text_batches(batches, _BLOCK_BYTES):
            encoder = encoder or CachingEncoder(broadcast_json.value)
            ids, offsets = encoder.encode(block["text"])
            ids = np.insert(
                ids.astype(token_format.dtype), offsets[1:], token_format.end_id
            )
            doc_lengths = np.diff(offsets) + 1
            doc_idx, piece_idx = segment_indices(
                -(-doc_lengths // token_format.sequence_length)
            )
            stop = (
                (doc_lengths[doc_idx] - 1) % token_format.sequence_length
                + 1
                + piece_idx * token_format.sequence_length
            )
            length = np.minimum(stop, token_format.sequence_length)
            pieces = split_bytes(ids, lengths_to_offsets(length))
            yield block["doc_id"].take(
                doc_idx
            ), piece_idx, stop - length, length, pieces

    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    return map_batches(
        texts_df,
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def estimate_pieces(docs: DataFrame, token_format: TokenFormat) -> int:
    """Estimate the total number of pieces from the byte lengths of the documents."""
    pieces_per_doc = 1 + F.octet_length(text_or_empty()) / (
        _BYTES_PER_TOKEN * token_format.sequence_length
    )
    return int(docs.agg(F.sum(pieces_per_doc)).first()[0] or 0)


class CachingEncoder:
    """Wraps a tokenizer with a per-word cache, producing the same ids as the tokenizer itself.

    A byte-level BPE never merges across a space that is followed by non-whitespace, so a text can
    be encoded word by word. Any other kind of tokenizer falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_spaces(json.loads(tokenizer_json))
        self._words = self._word_ids = _EMPTY_BINARY_ARRAY
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level token string has one character per byte.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and the offsets delimiting each text."""
        if not self._by_word:
            return self._encode_whole(texts)
        data, text_offsets = flatten_bytes(texts)
        is_boundary = _word_starts(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids, id_offsets = flatten_bytes(self._ids_of(split_bytes(data, word_offsets)))
        return (
            ids.view(np.uint32),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as a binary value, encoding only the cache misses."""
        if self._words.nbytes + self._word_ids.nbytes > _CACHE_BYTES:
            self._words = self._word_ids = _EMPTY_BINARY_ARRAY
        # Cached words keep their dictionary indices, and new words are appended.
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = encoded.dictionary
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(self._words[num_cached:])]
        )
        return self._word_ids.take(encoded.indices[num_cached:])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode many words per call, then split the ids by word using the token byte lengths."""
        data, offsets = flatten_bytes(words)
        joins_previous = _word_starts(data)[offsets] & (np.diff(offsets, append=0) > 1)
        joins_previous[::_WORDS_PER_CALL] = False
        ids, _ = self._encode_whole(split_bytes(data, offsets[~joins_previous]))
        return split_bytes(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.large_string()).to_pylist()
        # Encode one text per call so the tokenizer uses only the core allocated to this Spark task.
        encode = self._tokenizer.encode_batch_fast
        id_lists = [encode([text], add_special_tokens=False)[0].ids for text in strings]
        return np.fromiter(
            chain.from_iterable(id_lists), np.uint32
        ), lengths_to_offsets(list(map(len, id_lists)))


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a ``len(data) + 1`` mask of spaces followed by a byte that cannot begin whitespace."""
    starts = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == _SPACE)
    starts[spaces] = ~_WHITESPACE_LEAD_BYTE_MASK[data[spaces + 1]]
    return starts


def _splits_at_spaces(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or " " in text or not text.isascii()
            for token in config["added_tokens"]
            for text in [token["content"]]
        )
    )
