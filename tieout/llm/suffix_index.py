"""An incrementally built index of sparse suffix arrays for finding long repeated substrings.

Each batch of texts gets a suffix array, which is merge-joined with the existing levels and then
becomes a level itself. Levels of similar size are merged, so both the number of levels and the
number of rewrites per suffix are logarithmic (Bentley and Saxe, "Decomposable searching problems",
1980).

A full suffix array is several times as large as its text. These store only the suffixes selected
as the minimizer of some window of ``min_length`` bytes (Grabowski and Raniszewski, "Sampling the
suffix array with minimizers", 2015), sorted by their *head*, the first ``depth`` bytes. A head lies
within the windows that select it, so equal windows select equal heads and no duplicate is missed.

A level is a bucketed, sorted Parquet table. Scans and merges therefore need no shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.frames import union_all, unpivot
from tieout.llm.batches import Batches, Columns, split_bytes, map_batches
from tieout.session import default_settings, get_shuffle_partitions
from tieout.storage.scratch import TemporaryTable, new_scratch_folder

# Levels whose sizes differ by at most this factor are merged.
LEVEL_SIZE_RATIO = 1.5

_SUFFIXES_PER_RUN = 400_000
_WINDOWS_PER_SEGMENT = 1 << 18
_POSITION_MASK = np.uint64((1 << 24) - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SORT_KEY = ["head", "tie"]
_SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


@dataclass(frozen=True)
class SuffixSampling:
    """Minimizer sampling settings. A larger depth means more suffixes but fewer false positives."""

    min_length: int = 100
    depth: int = 32

    def __post_init__(self) -> None:
        if not 8 <= self.depth <= self.min_length:
            raise ValueError("depth must be 8 or more, and at most min_length")

    def elect(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each minimizer's head and the start and end of the bytes its windows cover."""
        num_heads = len(text) - self.depth + 1
        heads_per_window = self.min_length - self.depth + 1
        prefixes = np.ndarray(num_heads, "<u8", text, strides=(1,))
        minima = prefixes * _HASH_MULTIPLIER & ~_POSITION_MASK | np.arange(
            num_heads, dtype=np.uint64
        )
        span = 1
        while step := min(span, heads_per_window - span):
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        bounds = np.concatenate(
            [[0], np.flatnonzero(minima[1:] != minima[:-1]) + 1, [len(minima)]]
        )
        heads = np.ndarray(num_heads, f"S{self.depth}", text, strides=(1,))
        return (
            heads[minima[bounds[:-1]] & _POSITION_MASK],
            bounds[:-1],
            bounds[1:] + self.min_length - 1,
        )

    def sorted_runs(self, batches: Batches) -> Iterator[Columns]:
        """Yield the sampled suffixes of a partition as sorted runs of bounded size."""
        buffer, num_suffixes = [], 0
        for row_id, offset, segment in self._stretches(batches):
            heads, starts, stops = self.elect(segment)
            buffer.append(
                (heads, np.full(len(heads), row_id), offset + starts, stops - starts)
            )
            num_suffixes += len(heads)
            if num_suffixes >= _SUFFIXES_PER_RUN:
                yield self._sorted_run(buffer)
                buffer, num_suffixes = [], 0
        if buffer:
            yield self._sorted_run(buffer)

    def _stretches(self, batches: Batches) -> Iterator[tuple[int, int, bytes]]:
        """Split texts into overlapping segments so that each window lies in exactly one."""
        overlap = self.min_length - 1
        for batch in batches:
            for row_id, value in zip(batch["id"].to_pylist(), batch["text"]):
                text = value.as_py()
                for offset in range(0, len(text) - overlap, _WINDOWS_PER_SEGMENT):
                    yield row_id, offset, text[
                        offset : offset + _WINDOWS_PER_SEGMENT + overlap
                    ]

    @staticmethod
    def _sorted_run(buffer: list[tuple]) -> Columns:
        """Sort suffixes by head. Each head has one representative with ``tie`` 0. Its duplicates are
        salted with increasing values to avoid skew, so a hot head costs its bucket one row per run.
        """
        heads, *locations = map(np.concatenate, zip(*buffer))
        order = np.argsort(heads, kind="stable")
        heads, rank = heads[order], np.arange(len(heads) + 1)
        equals_previous = np.concatenate([[False], heads[1:] == heads[:-1], [False]])
        tie = (rank - np.maximum.accumulate(rank * ~equals_previous))[:-1]
        matched = equals_previous[:-1] | equals_previous[1:]
        return (
            split_bytes(heads, rank),
            tie,
            matched,
            *(column[order] for column in locations),
        )


class _IndexLevel:
    """A persisted suffix array. ``rows`` has every entry; ``suffixes`` is deduplicated by head."""

    def __init__(self, df: DataFrame, buckets: int):
        spark = df.sparkSession
        table_name = f"tieout_suffixes_{uuid.uuid4().hex}"
        self.folder = new_scratch_folder(spark, "suffixes")
        writer = df.write.bucketBy(buckets, *_SORT_KEY).sortBy(*_SORT_KEY)
        writer.saveAsTable(table_name, "parquet", path=self.folder.url())
        # The DataFrame retains the bucketing metadata, and the external files survive DROP TABLE.
        self.rows = spark.table(table_name)
        spark.sql(f"DROP TABLE {table_name}")
        self.suffixes = self.rows.filter("listed")
        self.size = self.rows.count()

    def side_by_side(self, newer: _IndexLevel, how: str) -> DataFrame:
        """Sort-merge join with a newer level, returning the entries as ``old`` and ``new``."""
        entry = F.struct("matched", "id", "start", "length")
        old_df = self.suffixes.select(*_SORT_KEY, entry.alias("old")).hint("merge")
        return old_df.join(
            newer.suffixes.select(*_SORT_KEY, entry.alias("new")), _SORT_KEY, how
        )


class SuffixIndex:
    """A multi-level index in the shared checkpoint folder. Use as a context manager to clean up."""

    def __init__(
        self, spark: SparkSession, sampling: SuffixSampling = SuffixSampling()
    ):
        self.sampling = sampling
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        self._spark = spark
        self._buckets = min(get_shuffle_partitions(spark), max_buckets)
        self._levels: list[_IndexLevel] = []
        self._matches: list[TemporaryTable] = []

    def add(self, batch_df: DataFrame) -> None:
        """Index a batch of binary ``text``. Each ``id`` must be unique within and across batches."""
        with default_settings(self._spark, _SORTED_BUCKET_SCAN_CONF):
            # Defer merging until the next batch arrives, since no scan would use a final merge.
            self._merge_like_levels()
            new_level = _IndexLevel(self._suffix_array(batch_df), self._buckets)
            match_dfs = [new_level.rows.filter("matched")]
            newly_matched = [
                F.when(~side["matched"], side) for side in map(F.col, ("old", "new"))
            ]
            for level in self._levels:
                match_dfs.append(
                    unpivot(
                        level.side_by_side(new_level, "inner"), newly_matched, ["head"]
                    )
                )
            self._levels.append(new_level)
            columns = F.xxhash64("head").alias("head"), "id", "start", "length"
            self._matches.append(
                TemporaryTable(union_all([df.select(*columns) for df in match_dfs]))
            )

    def matches(self) -> DataFrame:
        """Return every suffix with a duplicated head: a hash of that ``head``, and the ``id``,
        ``start`` and ``length`` of the span whose windows selected it. Rows may be duplicated.

        Any window that occurs twice in the batches indexed so far lies in one of these spans.
        """
        return union_all([table.rows for table in self._matches])

    def level_sizes(self) -> list[int]:
        """Return the number of suffixes in each level, oldest first."""
        return [level.size for level in self._levels]

    def drop_levels(self) -> None:
        """Delete the suffix arrays but keep the matches. Call this after the last batch."""
        while self._levels:
            self._levels.pop().folder.remove()

    def __enter__(self) -> SuffixIndex:
        return self

    def __exit__(self, *_: object) -> None:
        self.drop_levels()
        while self._matches:
            self._matches.pop().remove()

    def _suffix_array(self, batch_df: DataFrame) -> DataFrame:
        """Merge the sorted runs of all tasks and flag adjacent rows with equal heads as matched."""
        schema = (
            "head binary, tie int, matched boolean, id bigint, start int, length int"
        )
        runs_df = map_batches(
            batch_df.select("id", "text").dropna(), self.sampling.sorted_runs, schema
        )
        window = Window.partitionBy(*_SORT_KEY).orderBy("id", "start")
        has_previous, has_next = (
            F.isnotnull(fn("id").over(window)) for fn in (F.lag, F.lead)
        )
        return runs_df.repartition(self._buckets, *_SORT_KEY).withColumns(
            {
                "matched": F.col("matched") | has_previous | has_next,
                "listed": (F.col("tie") == 0) & ~has_previous,
            }
        )

    def _merge_like_levels(self) -> None:
        levels = self._levels
        while len(levels) > 1 and levels[-2].size <= LEVEL_SIZE_RATIO * levels[-1].size:
            older, newer = levels[-2:]
            in_both = F.isnotnull("old") & F.isnotnull("new")
            entry = F.coalesce("old", "new")
            merged_df = older.side_by_side(newer, "full").select(
                *_SORT_KEY,
                (in_both | entry["matched"]).alias("matched"),
                *(entry[name].alias(name) for name in ("id", "start", "length")),
                F.lit(True).alias("listed"),
            )
            levels[-2:] = [_IndexLevel(merged_df, self._buckets)]
            older.folder.remove()
            newer.folder.remove()
