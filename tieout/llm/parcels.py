"""Shuffle shingles in binary blocks (parcels), at about eight bytes each instead of a row each."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tieout.llm.batches import Batches, Columns, map_batches, run_offsets

# Maximum target partitions per sending task. A higher fan-out would leave parcels nearly empty.
FAN_OUT = 4096

PARCELS = "task int, ids binary, shingles binary, counts binary"


class ShingleEntries(NamedTuple):
    """Parallel arrays of document ids, shingles and optional counts (empty if omitted)."""

    ids: np.ndarray
    shingles: np.ndarray
    counts: np.ndarray = np.empty(0, np.uint32)


class ShuffleRouter:
    """Routes each entry to the partition given by ``partition_func`` modulo ``num_partitions``.

    With more than ``FAN_OUT`` partitions, routing takes multiple hops: an entry first goes to a
    partition near its target, which regroups and forwards it.
    """

    def __init__(
        self,
        num_partitions: int,
        partition_func: Callable[[ShingleEntries], np.ndarray],
    ):
        self._tasks = num_partitions
        self._address = partition_func
        self._nearness = [ceil(num_partitions / FAN_OUT)]
        while self._nearness[-1] > 1:
            self._nearness.append(ceil(self._nearness[-1] / FAN_OUT))

    def pack(self, entries: ShingleEntries, hop: int = 0) -> Columns:
        """Serialize entries to ``PARCELS`` rows. Ids are stored as compressed deltas (mostly 0)."""
        stride, (ids, shingles, counts) = self._nearness[hop], entries
        targets = self._address(entries) % self._tasks // stride * stride
        targets = np.minimum(
            targets + TaskContext.get().partitionId() % stride, self._tasks - 1
        )
        order = np.argsort(
            targets.astype(np.min_scalar_type(self._tasks)), kind="stable"
        )
        groups = [
            order[start:stop] for start, stop in pairwise(run_offsets(targets[order]))
        ]
        return (
            [targets[group[0]] for group in groups],
            [
                pa.compress(np.diff(ids[group], prepend=0), "zstd", asbytes=True)
                for group in groups
            ],
            [shingles[group].tobytes() for group in groups],
            [counts[group].tobytes() if len(counts) else b"" for group in groups],
        )

    def deliver(self, parcels: DataFrame) -> DataFrame:
        """Shuffle the packed entries to their target partitions."""
        for hop in range(1, len(self._nearness)):
            shuffled = parcels.repartitionById(self._tasks, "task")
            parcels = map_batches(shuffled, partial(self._send_on, hop), PARCELS)
        return parcels.repartitionById(self._tasks, "task")

    def _send_on(self, hop: int, batches: Batches) -> Iterator[Columns]:
        yield self.pack(unpack_entries(batches), hop)


def unpack_entries(batches: Batches) -> ShingleEntries:
    """Deserialize all parcels in a partition and concatenate their entries."""
    ids = bytearray()
    shingles = bytearray()
    counts = bytearray()
    for parcel in (parcel for batch in batches for parcel in batch.to_pylist()):
        id_deltas = pa.decompress(parcel["ids"], len(parcel["shingles"]), "zstd")
        ids += np.frombuffer(id_deltas, np.int64).cumsum().tobytes()
        shingles += parcel["shingles"]
        counts += parcel["counts"]
    return ShingleEntries(
        *map(np.frombuffer, (ids, shingles, counts), (np.int64, np.int64, np.uint32))
    )
