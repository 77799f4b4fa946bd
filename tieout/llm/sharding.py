"""Uniformly shuffle rows into equal-sized shards with a single exchange.

Under a uniform permutation, the row counts sent from each input partition to each output partition
form a matrix with a multivariate hypergeometric distribution. Sampling that matrix, permuting each
input partition, exchanging the rows and permuting each output partition gives the same distribution
as one global permutation (Gustedt, "Efficient sampling of random permutations", 2008).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import ceil

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.llm.batches import (
    Batches,
    Columns,
    lengths_to_offsets,
    extend_schema,
    map_batches,
)
from tieout.session import get_shuffle_partitions
from tieout.storage.scratch import materialize

# ``monotonically_increasing_id`` is the partition id followed by this many bits for the row index.
RANK_BITS = 33


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, *, stable_partitions: bool = False
) -> DataFrame:
    """Assign each row a random ``shard`` and a ``slot`` within it, numbered consecutively from 0.

    Shard sizes differ by at most one row. Assignment ignores column values, so null, duplicate and
    very long values are treated like any other. With fewer rows than shards, the last shards are
    empty.

    Rows are counted in one pass and assigned in another, so both passes and any retried task must
    see the same partitions. The input is therefore materialized first, unless ``stable_partitions``
    indicates that it is read directly from files. The result is deterministic for a given seed and
    partitioning.
    """
    if num_shards < 1:
        raise ValueError("shards must be 1 or more")
    columns = df.drop("shard", "slot").columns
    temp_columns = [f"c{i}" for i in range(len(columns))]
    df = df.drop("shard", "slot").toDF(*temp_columns)
    df = df.withColumn("origin", F.monotonically_increasing_id())
    df = df if stable_partitions else materialize(df)

    row_counts = dict(df.groupBy(F.shiftright("origin", RANK_BITS)).count().collect())
    sender_sizes = [
        row_counts.get(sender, 0) for sender in range(max(row_counts, default=0) + 1)
    ]
    # Split shards into partitions so that parallelism scales with the data, not the shard count.
    parts_per_shard = ceil(
        max(get_shuffle_partitions(df.sparkSession), len(sender_sizes)) / num_shards
    )
    part_sizes = [
        _even_split(size, parts_per_shard)
        for size in _even_split(sum(sender_sizes), num_shards)
    ]
    matrix = CommunicationMatrix(
        lengths_to_offsets(sender_sizes), np.array(part_sizes), seed
    )

    extra_fields = "part int, shard int, first_slot bigint, draw bigint"
    assigned = map_batches(df, matrix.deal, extend_schema(df.schema, extra_fields))
    rank = F.row_number().over(Window.partitionBy("part").orderBy("draw"))
    return (
        assigned.repartitionById(num_shards * parts_per_shard, "part")
        .select(*temp_columns, "shard", F.col("first_slot") + rank - 1)
        .toDF(*columns, "shard", "slot")
    )


@dataclass(frozen=True)
class CommunicationMatrix:
    """Row counts sent from each input partition (sender) to each output partition (part).

    No process ever holds more than one row of the matrix.
    """

    sender_bounds: np.ndarray
    part_sizes: np.ndarray  # Indexed by shard, then by partition within the shard
    seed: int

    def line(self, sender: int) -> np.ndarray:
        """Return the number of rows that ``sender`` sends to each output partition.

        The sender range is bisected repeatedly, and each split of the slots between two halves is
        sampled with its own seed. All tasks therefore derive the same matrix without coordination.
        """
        low = 0
        high = len(self.sender_bounds) - 1
        slot_counts = self.part_sizes.ravel()
        while high - low > 1:
            middle = (low + high) // 2
            left_size = self.sender_bounds[middle] - self.sender_bounds[low]
            left_counts = hypergeometric(
                self._random(low, high), slot_counts, left_size
            )
            if sender < middle:
                high, slot_counts = middle, left_counts
            else:
                low = middle
                slot_counts = slot_counts - left_counts
        return slot_counts

    def deal(self, batches: Batches) -> Iterator[Columns]:
        """Assign each row an output partition and a random sort key within it."""
        get_permutation = lru_cache(maxsize=1)(self._permuted)
        first_slots = (self.part_sizes.cumsum(axis=1) - self.part_sizes).ravel()
        for batch in batches:
            senders, ranks = np.divmod(batch["origin"].to_numpy(), 1 << RANK_BITS)
            for sender in dict.fromkeys(senders.tolist()):
                mask = senders == sender
                if (
                    ranks[mask].max()
                    >= np.diff(self.sender_bounds[sender : sender + 2]).sum()
                ):
                    raise RuntimeError("the partitions changed between two reads")
                part_ids, sort_keys = (
                    column[ranks[mask]] for column in get_permutation(sender)
                )
                shard_ids = part_ids // self.part_sizes.shape[1]
                yield [
                    *batch.filter(mask).columns,
                    part_ids,
                    shard_ids,
                    first_slots[part_ids],
                    sort_keys,
                ]

    def _permuted(self, sender: int) -> tuple[np.ndarray, np.ndarray]:
        rng = self._random(sender, sender + 1)
        part_ids = rng.permutation(
            np.repeat(np.arange(self.part_sizes.size), self.line(sender))
        )
        return part_ids, rng.integers(2**63, size=len(part_ids))

    def _random(self, low: int, high: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, low, high])


def hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the count per category.

    NumPy's sampler is limited to a billion items. This one includes each item with equal
    probability, then corrects the small surplus or shortfall with randomly chosen items. Both steps
    treat all items alike, so every subset of the requested size is equally likely.
    """
    sampled = rng.binomial(counts, sample_size / max(counts.sum(), 1))
    shortfall = sample_size - sampled.sum()
    cumulative_counts = np.cumsum(counts - sampled if shortfall > 0 else sampled)
    indices = rng.choice(cumulative_counts[-1], abs(shortfall), replace=False)
    np.add.at(
        sampled,
        cumulative_counts.searchsorted(indices, side="right"),
        np.sign(shortfall),
    )
    return sampled


def _even_split(total: int, num_parts: int) -> np.ndarray:
    return total // num_parts + (np.arange(num_parts) < total % num_parts)
