"""Exact substring deduplication: remove passages that occur earlier in the corpus, byte for byte.

The suffix index identifies candidate spans whose windows may be duplicates. Only those spans are
extracted, grouped by their shared head, and compared window by window, so most of the corpus is
never compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from zlib import crc32

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.distributed.joins import join_lookup
from tieout.functions.columns import all_of, make_unique_name, named
from tieout.llm.batches import (
    Batches,
    Columns,
    rows_to_batches,
    batches_to_rows,
    map_batches,
)
from tieout.llm.documents import (
    collect_top_counts,
    low_disk_usage,
    let,
    text_or_empty,
    with_row_ids,
)
from tieout.llm.suffix_index import SuffixSampling, SuffixIndex
from tieout.session import get_shuffle_partitions
from tieout.storage.scratch import TemporaryTable, materialize

# To limit skew, a head is split by window if it has more candidate spans than the per-task average,
# clamped to these bounds.
HOT_STRETCHES = (500, 20_000)
# Maximum number of hot heads to split. The rest are compared unsplit, with the same result.
MAX_HOT_HEADS = 1_000_000

_TEXTS_AT_ONCE = 100
_ROWS_AT_ONCE = 20_000
_REMEMBERED_STRETCHES = 200_000
_STRETCHES = "head bigint, id bigint, start int, stop int, content binary"


def find_repeats(
    docs: DataFrame, sampling: SuffixSampling = SuffixSampling(), batches: int = 4
) -> DataFrame:
    """Add ``spans``: the maximal ranges (``start``, ``stop``) of repeated UTF-8 bytes in each text.

    A byte is repeated if it lies in a window of ``sampling.min_length`` bytes that also occurs
    earlier, in the same document or one with a smaller id. Windows never cross documents, so a
    null, empty or short text has no spans. ``with_row_ids`` orders null and duplicate ids; of two
    identical rows, one counts as the repeat. The result is independent of ``batches``.
    """
    return _with_spans(docs.drop("spans"), "spans", sampling, batches)


def remove_repeats(
    docs: DataFrame, sampling: SuffixSampling = SuffixSampling(), batches: int = 4
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, leaving everything else unchanged.

    Partially repeated multi-byte characters are preserved. Fully repeated documents are dropped.
    """
    name = make_unique_name("spans", docs.columns)
    spans = F.col(name)
    deduped_text = remaining_bytes(F.col("text"), spans, whole_characters=True).cast(
        "string"
    )
    fully_repeated = F.exists(
        spans, lambda span: _span_length(span) == F.octet_length("text")
    )
    return (
        _with_spans(docs, name, sampling, batches)
        .filter(~fully_repeated)
        .withColumn(
            "text", F.when(F.size(spans) > 0, deduped_text).otherwise(F.col("text"))
        )
        .drop(name)
    )


def removed_bytes(spans: Column) -> Column:
    """Return the number of bytes covered by the spans."""
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, span: acc + _span_length(span)
    )


def remaining_bytes(
    text: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Return the bytes outside ``spans``, optionally preserving characters that a span splits."""

    def remove_spans(content: Column) -> Column:
        def align_boundary(place: Column, direction: int) -> Column:
            if not whole_characters:
                return place
            offsets = F.sequence(place, place + 3 * direction)
            return F.filter(offsets, lambda pos: ~_is_continuation_byte(content, pos))[
                0
            ]

        def extract_gap(i: Column) -> Column:
            start = align_boundary(F.zeroifnull(F.get(spans, i - 1)["stop"]), -1)
            stop = align_boundary(
                F.coalesce(F.get(spans, i)["start"], F.length(content)), 1
            )
            # ``array_join`` only accepts strings. Neither cast validates the bytes.
            return F.substring(content, start + 1, stop - start).cast("string")

        return F.array_join(
            F.transform(F.sequence(F.lit(0), F.size(spans)), extract_gap), ""
        )

    return let(text.cast("binary"), remove_spans).cast("binary")


def _with_spans(
    docs: DataFrame, name: str, sampling: SuffixSampling, batches: int
) -> DataFrame:
    spark, columns = docs.sparkSession, docs.columns
    docs, row_id_col = with_row_ids(docs)
    texts = docs.select(
        F.col(row_id_col).alias("id"), text_or_empty().cast("binary").alias("text")
    )
    with low_disk_usage(spark), SuffixIndex(spark, sampling) as index:
        for batch in _split_by_id_range(texts, batches):
            index.add(batch)
        index.drop_levels()
        spans = repeated_spans(texts, index).toDF(row_id_col, name)
    spans_or_empty = F.coalesce(name, F.array()).alias(name)
    return docs.join(spans, row_id_col, "left").select(
        *map(named, columns), spans_or_empty
    )


def _split_by_id_range(texts: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Split all rows into disjoint id ranges of similar size. Scans skip out-of-range files."""
    quantiles = [i / batches for i in range(1, batches + 1)]
    (upper_bounds,) = texts.agg(F.percentile_approx("id", quantiles)).first()
    for lower, upper in pairwise([None, *sorted(set(upper_bounds or []))[:-1], None]):
        predicates = [] if lower is None else [F.col("id") > lower]
        predicates += [] if upper is None else [F.col("id") <= upper]
        yield texts.filter(all_of(predicates))


def repeated_spans(
    texts: DataFrame, index: SuffixIndex, batch: DataFrame | None = None
) -> DataFrame:
    """Return the ``id`` and ``spans`` of all indexed ``texts`` that contain repeats.

    Pass ``batch`` to deduplicate a new batch incrementally. Only its matches are then verified.
    """
    matches = index.matches()
    if batch is None:
        return _verify_matches(texts, matches, index.sampling)
    heads = matches.join(batch, "id", "left_semi").select("head").distinct()
    with TemporaryTable(
        join_lookup(matches, heads, ["head"], spread_by=["id"], how="inner")
    ) as batch_matches:
        return _verify_matches(texts, batch_matches, index.sampling).join(
            batch, "id", "left_semi"
        )


def _verify_matches(
    texts: DataFrame, matches: DataFrame, sampling: SuffixSampling
) -> DataFrame:
    verifier = _WindowVerifier(sampling.min_length, _find_hot_heads(matches))
    span = F.struct("start", (F.col("start") + F.col("length")).alias("stop"), "head")
    spans_by_id = matches.groupBy("id").agg(
        F.sort_array(F.collect_set(span)).alias("wanted")
    )
    candidates = texts.join(spans_by_id, "id").sortWithinPartitions("id")
    candidates = candidates.select(
        "id", "text", "wanted.start", "wanted.stop", "wanted.head"
    )
    # Materializing the spans frees the texts' shuffle data before the spans are shuffled.
    with TemporaryTable(
        map_batches(candidates, verifier.fetch, _STRETCHES)
    ) as extracted:
        by_head = extracted.repartition("head").sortWithinPartitions(
            "head", "id", "start"
        )
        repeats = map_batches(
            by_head, verifier.compare, "id bigint, start int, stop int"
        )
        return materialize(_merge_spans(repeats))


def _find_hot_heads(matches: DataFrame) -> frozenset[int]:
    lower, upper = HOT_STRETCHES
    threshold = min(
        max(matches.count() // get_shuffle_partitions(matches.sparkSession), lower),
        upper,
    )
    hot_heads = matches.groupBy("head").count().filter(F.col("count") > threshold)
    return frozenset(collect_top_counts(hot_heads, MAX_HOT_HEADS))


def _merge_spans(repeats: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans within each document."""
    window_spec = Window.partitionBy("id").orderBy("start")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repeats.withColumn("opens", F.col("start") > prev_max_stop)
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy("id", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy("id")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


@dataclass(frozen=True)
class _WindowVerifier:
    """Map and reduce sides of the span verification shuffle. Both process spans in corpus order."""

    min_length: int
    hot_heads: frozenset[int]

    def fetch(self, batches: Batches) -> Iterator[Columns]:
        """Extract candidate spans. Spans this task has already seen are known repeats and are sent
        without content. Spans with a hot head are split into windows keyed by checksum.
        """
        return rows_to_batches(
            self._fetched(batches_to_rows(batches, _TEXTS_AT_ONCE)), _ROWS_AT_ONCE
        )

    def compare(self, batches: Batches) -> Iterator[Columns]:
        """Return the part of each span that also occurs in an earlier span with the same head."""
        groups = groupby(batches_to_rows(batches, _ROWS_AT_ONCE), itemgetter(0))
        repeats = (repeat for _, group in groups for repeat in self._repeats(group))
        return rows_to_batches(repeats, _ROWS_AT_ONCE)

    def _fetched(self, rows: Iterable[tuple]) -> Iterator[tuple]:
        seen: set[bytes] = set()

        def add_if_new(content: bytes) -> bool:
            if len(seen) > _REMEMBERED_STRETCHES:
                seen.clear()
            prev_size = len(seen)
            seen.add(content)
            return len(seen) > prev_size

        def record_repeat(start: int, stop: int) -> None:
            if repeats and start <= repeats[-1][1]:
                start = repeats.pop()[0]
            repeats.append((start, stop))

        for row_id, text, starts, stops, heads in rows:
            repeats: list[tuple[int, int]] = []
            for start, stop, head in zip(starts, stops, heads):
                content = text[start:stop]
                if not add_if_new(content):
                    record_repeat(start, stop)
                elif head not in self.hot_heads:
                    yield head, row_id, start, stop, content
                else:
                    for pos, window in enumerate(self._windows(content), start):
                        if window == content or add_if_new(window):
                            yield crc32(window), row_id, pos, pos + len(window), window
                        else:
                            record_repeat(pos, pos + len(window))
            yield from ((row_id, row_id, start, stop, None) for start, stop in repeats)

    def _repeats(self, group: Iterable[tuple]) -> Iterator[tuple]:
        seen_contents: set[bytes] = set()
        seen_windows: set[bytes] = set()
        for _, row_id, start, stop, content in group:
            if content is None or content in seen_contents:
                yield row_id, start, stop
                continue
            # Build windows lazily: most groups hold only copies of one span and never need them.
            if seen_contents:
                seen_windows = seen_windows or set(self._windows(*seen_contents))
                windows = self._windows(content)
                if matches := [
                    pos
                    for pos, window in enumerate(windows, start)
                    if window in seen_windows
                ]:
                    # All windows of a span contain its head, so they overlap.
                    yield row_id, matches[0], matches[-1] + self.min_length
                seen_windows.update(windows)
            seen_contents.add(content)

    def _windows(self, content: bytes) -> list[bytes]:
        size = self.min_length
        return [content[pos : pos + size] for pos in range(len(content) - size + 1)]


def _span_length(span: Column) -> Column:
    return span["stop"] - span["start"]


def _is_continuation_byte(content: Column, place: Column) -> Column:
    return F.substring(content, place + 1, 1).between(F.lit(b"\x80"), F.lit(b"\xbf"))
