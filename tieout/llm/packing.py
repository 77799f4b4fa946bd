"""Bin-pack documents into as few training sequences as possible.

Token pieces are hash-partitioned into groups of similar size. Each group therefore has the same
length distribution as the corpus, so packing groups independently loses very little efficiency.
Spark sorts each group by descending length, and its pieces are then packed in a single pass.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import lru_cache
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.batches import Batches, Columns, extend_schema, map_batches
from tieout.llm.tokens import TokenFormat, estimate_pieces, token_pieces
from tieout.session import get_shuffle_partitions

# Larger groups barely improve packing efficiency.
PIECES_PER_GROUP = 8_000
# Each group allocates sequence ids from its own range.
IDS_PER_GROUP = 1 << 32


class Bins(ABC):
    """Base bin packer that indexes open sequences by their gap (remaining capacity)."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        self._by_gap: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence index and the offset within it."""
        gap = self.choose_gap(length) if length < self.capacity else None
        if gap is None:
            gap, sequence = self.capacity, self.opened
            self.opened += 1
        else:
            sequence = self._by_gap[gap].pop()
            self.count(gap, -1)
        if gap > length:
            self._by_gap[gap - length].append(sequence)
            self.count(gap - length, 1)
        return sequence, self.capacity - gap

    @abstractmethod
    def choose_gap(self, length: int) -> int | None:
        """Return the gap to fill with a piece of this length, or None to open a new sequence."""

    @abstractmethod
    def count(self, gap: int, delta: int) -> None:
        """Adjust the number of open sequences with this gap by ``delta`` (+1 or -1)."""


class SumOfSquaresPacker(Bins):
    """Bin packer that minimizes the sum of squared open-sequence counts per gap.

    This spreads open sequences over many gap sizes, so later pieces find exact fits (Csirik et
    al., "On the sum-of-squares algorithm for bin packing", 2006). Unlike an unbounded stream, a
    group is finite, so a new sequence is opened only when no existing one has room.
    """

    def __init__(self, capacity: int):
        super().__init__(capacity)
        self._open = np.zeros(capacity, np.int64)

    def choose_gap(self, length: int) -> int | None:
        new_gaps = np.flatnonzero(self._open[length:])
        if not len(new_gaps):
            return None
        # Incrementing a count n adds 2n + 1; decrementing subtracts 2n - 1. Full bins are excluded.
        deltas = (
            2 * (self._open[new_gaps] - self._open[new_gaps + length])
            + 1
            + (new_gaps > 0)
        )
        return int(new_gaps[deltas.argmin()]) + length

    def count(self, gap: int, delta: int) -> None:
        self._open[gap] += delta


def pack_documents(
    docs: DataFrame, token_format: TokenFormat, pieces_per_group: int = PIECES_PER_GROUP
) -> DataFrame:
    """Return the documents' ``token_pieces``, each assigned a ``sequence_id`` and an ``offset``.

    Pieces are contiguous from offset 0. Every input row is packed, including duplicates and rows
    with a null id; a null or empty text takes one token. Ties go to the smallest gap. The result is
    independent of the input partitioning, and the pieces of a sequence share a partition.
    """

    def assign_sequences(batches: Batches) -> Iterator[Columns]:
        get_packer = lru_cache(maxsize=1)(
            lambda _: SumOfSquaresPacker(token_format.sequence_length)
        )
        for batch in filter(len, batches):
            groups, lengths = (batch[name].to_pylist() for name in ("group", "length"))
            placements = [
                get_packer(group).place(length)
                for group, length in zip(groups, lengths)
            ]
            sequences, offsets = np.array(placements).T
            yield [
                *batch.columns,
                np.array(groups) * IDS_PER_GROUP + sequences,
                offsets,
            ]

    pieces = group_token_pieces(docs, token_format, pieces_per_group)
    schema = extend_schema(pieces.schema, "sequence_id bigint, offset bigint")
    return map_batches(pieces, assign_sequences, schema).drop("group")


def group_token_pieces(
    docs: DataFrame, token_format: TokenFormat, pieces_per_group: int
) -> DataFrame:
    """Partition ``token_pieces`` by a hashed ``group`` and sort each group by descending length."""
    num_groups = max(1, ceil(estimate_pieces(docs, token_format) / pieces_per_group))
    groups_per_task = max(1, num_groups // get_shuffle_partitions(docs.sparkSession))
    return (
        token_pieces(docs, token_format)
        .withColumn("draw", F.xxhash64("doc_id", "piece", "ids"))
        .withColumn("group", F.pmod("draw", F.lit(num_groups)).cast("int"))
        .repartitionById(ceil(num_groups / groups_per_task), "group")
        .sortWithinPartitions("group", F.desc("length"), "draw")
        .drop("draw")
    )
