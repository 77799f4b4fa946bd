"""Build document shingle sets, each ordered by ascending document frequency.

Shingles are 64-bit hashes. Frequencies are computed over all documents: each shingle is shuffled to
the task that counts it, and is shuffled back only if it also occurs in another document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tieout.frames import union_all
from tieout.llm.batches import (
    Batches,
    Columns,
    lengths_to_offsets,
    map_batches,
    run_offsets,
    split_text_batches,
)
from tieout.llm.documents import collect_top_counts
from tieout.llm.parcels import PARCELS, ShingleEntries, ShuffleRouter, unpack_entries
from tieout.session import get_shuffle_partitions
from tieout.storage.scratch import TemporaryTable

# Shingles seen at least this often are hot keys. They keep their count from profiling instead of
# being shuffled to a single task.
COMMON_FROM = 1_000
MAX_COMMON_SHINGLES = 200_000
# Number of counting passes. Only one pass uses shuffle disk space at a time.
TURNS = 2

_BLOCK_BYTES = 4 << 20
_SHINGLES_PER_TASK = 1_500_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# (set id, set size, shingles shared with other documents, their document frequencies)
RankedSet = tuple[int, int, np.ndarray, np.ndarray]


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's word n-grams of length ``words``.

    Only ASCII letters are lowercased. A text with fewer words yields one shingle, and a text with
    no words yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    encoded = tokens.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    hashes = hashes[encoded.indices.to_numpy()[is_word]]
    sets = []
    for start, stop in pairwise(
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()].tolist()
    ):
        width = max(min(words, stop - start), 1)
        num_shingles = stop - start - width + 1
        shingles = hashes[start : start + num_shingles]
        for offset in range(start + 1, start + width):
            shingles = shingles * _MULTIPLIER + hashes[offset : offset + num_shingles]
        shingles = np.sort(shingles.view(np.int64))
        sets.append(shingles[run_offsets(shingles)[:-1]])
    return sets


def profile_sets(texts: DataFrame, words: int) -> DataFrame:
    """Return the ``id``, ``doc_id``, shingle set ``size`` and 128-bit set ``digest`` per ``text``.

    The first row of each block also holds the block's ``frequent`` shingles and their ``counts``.
    """

    def profile_partition(batches: Batches) -> Iterator[Columns]:
        for block in split_text_batches(batches, _BLOCK_BYTES):
            sets = shingle_sets(block["text"], words)
            shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
            null_padding = [None] * (len(sets) - 1)
            frequent = (
                [values[counts > 2], *null_padding] for values in (shingles, counts)
            )
            sizes = list(map(len, sets))
            digests = list(map(xxh3_128_digest, sets))
            yield block["id"], block["doc_id"], sizes, digests, *frequent

    profile_fields = (
        "size bigint, digest binary, frequent array<bigint>, counts array<bigint>"
    )
    return map_batches(
        texts, profile_partition, f"id bigint, doc_id bigint, {profile_fields}"
    )


def rank_sets(
    texts: DataFrame,
    words: int,
    profiles: DataFrame,
    selected_sets: DataFrame,
    transform: Callable[[Iterator[RankedSet]], Iterator[Columns]],
    schema: str,
) -> TemporaryTable:
    """Rank each selected set's shingles by frequency and materialize the output of ``transform``.

    ``selected_sets`` lists the sets by ``id`` and ``size``.
    """
    total_shingles = profiles.agg(F.zeroifnull(F.sum("size"))).first()[0]
    num_partitions = max(
        get_shuffle_partitions(texts.sparkSession),
        ceil(total_shingles / TURNS / _SHINGLES_PER_TASK),
    )
    block_counts = profiles.select(F.inline(F.arrays_zip("frequent", "counts"))).toDF(
        "shingle", "count"
    )
    totals = block_counts.groupBy("shingle").agg(F.sum("count").alias("count"))
    common_counts = collect_top_counts(
        totals.filter(F.col("count") >= COMMON_FROM), MAX_COMMON_SHINGLES
    )
    counter = _ShingleCounter(words, num_partitions, common_counts)
    with ExitStack() as stack:
        parcel_dfs = [
            map_batches(selected_sets.select("id", "size"), counter.announce, PARCELS)
        ]
        for pass_index in range(TURNS):
            parcels = map_batches(
                texts.select("id", "text"), partial(counter.send, pass_index), PARCELS
            )
            counted = map_batches(
                counter.outward.deliver(parcels), counter.count, PARCELS
            )
            parcel_dfs.append(stack.enter_context(TemporaryTable(counted)))
        by_doc = counter.homeward.deliver(union_all(parcel_dfs))
        return TemporaryTable(
            map_batches(
                by_doc, lambda batches: transform(_iter_ranked_sets(batches)), schema
            )
        )


class _ShingleCounter:
    """Stages that shuffle shingles by hash, count them and shuffle them back by document id."""

    def __init__(self, words: int, num_partitions: int, common_counts: dict[int, int]):
        self._words = words
        self._common = pa.array(list(common_counts), pa.int64())
        self._common_counts = np.array(list(common_counts.values()), np.int64).clip(
            max=2**32 - 1
        )
        self.outward = ShuffleRouter(num_partitions, self._counter_of)
        self.homeward = ShuffleRouter(
            num_partitions, lambda entries: _hash_ids(entries.ids)
        )

    def send(self, pass_index: int, batches: Batches) -> Iterator[Columns]:
        """Pack the shingles that belong to this counting pass."""
        for block in split_text_batches(batches, _BLOCK_BYTES):
            sets = shingle_sets(block["text"], self._words)
            ids = np.repeat(block["id"].to_numpy(), list(map(len, sets)))
            shingles = np.concatenate(sets)
            in_pass = (shingles >> 48) % TURNS == pass_index
            yield self.outward.pack(ShingleEntries(ids[in_pass], shingles[in_pass]))

    def count(self, batches: Batches) -> Iterator[Columns]:
        """Count a partition's shingles and route the shared ones back to their documents."""
        ids, shingles, _ = unpack_entries(batches)
        order = np.argsort(shingles)
        doc_freqs = np.diff(run_offsets(shingles[order])).astype(np.uint32)
        counts = np.empty(len(order), np.uint32)
        counts[order] = np.repeat(doc_freqs, doc_freqs)
        common_indices = self._place_in_common(shingles)
        counts[common_indices >= 0] = self._common_counts[
            common_indices[common_indices >= 0]
        ]
        is_shared = counts > 1
        yield self.homeward.pack(
            ShingleEntries(ids[is_shared], shingles[is_shared], counts[is_shared])
        )

    def announce(self, batches: Batches) -> Iterator[Columns]:
        """Route each selected set's size to its document's partition as a sentinel with count 0."""
        for batch in batches:
            ids = batch["id"].to_numpy()
            sizes = batch["size"].to_numpy()
            yield self.homeward.pack(
                ShingleEntries(ids, sizes, np.zeros(len(ids), np.uint32))
            )

    def _counter_of(self, entries: ShingleEntries) -> np.ndarray:
        """Return partition keys: the shingle hash, or the document id hash for common shingles."""
        is_common = self._place_in_common(entries.shingles) >= 0
        return np.where(is_common, _hash_ids(entries.ids), entries.shingles)

    def _place_in_common(self, shingles: np.ndarray) -> np.ndarray:
        return pc.index_in(shingles, self._common).fill_null(-1).to_numpy()


def _iter_ranked_sets(batches: Batches) -> Iterator[RankedSet]:
    ids, shingles, counts = unpack_entries(batches)
    id_order = np.argsort(ids)
    for start, stop in pairwise(run_offsets(ids[id_order]).tolist()):
        idx = id_order[start:stop]
        idx = idx[np.lexsort((shingles[idx], counts[idx]))]
        if counts[idx[0]] == 0:
            yield int(ids[idx[0]]), int(shingles[idx[0]]), shingles[idx[1:]], counts[
                idx[1:]
            ]


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    """Hash ids to evenly distributed values, regardless of patterns in the input."""
    return (ids.view(np.uint64) * _MULTIPLIER >> np.uint64(32)).view(np.int64)
