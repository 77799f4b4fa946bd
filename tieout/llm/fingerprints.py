"""Document fingerprinting with closed syncmers, using only built-in Spark functions.

A k-mer (a substring of k bytes) is a *closed syncmer* if its smallest s-mer, by hash, is its first
or its last (Edgar, "Syncmers are more sensitive than minimizers", 2021). These k-mers are used as
anchors. Selection depends only on the k-mer, so a passage has the same anchors wherever it occurs.
About 2 / (k - s + 1) of all k-mers are anchors, and any passage of 2k - s - 1 bytes contains one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.distributed.joins import join_lookup
from tieout.functions.columns import ratio, make_struct
from tieout.llm.documents import expand_struct, let, text_or_empty
from tieout.llm.neighbours import with_next_row

# Long texts are scanned in overlapping chunks, so that only their anchors are held in memory.
_CHUNK_BYTES = 4096


@dataclass(frozen=True)
class Syncmers:
    """Selects anchors of ``k`` UTF-8 bytes based on the hashes of their ``s``-byte substrings."""

    k: int = 24
    s: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("s must lie between 0 and k")

    def anchors(self, text: Column) -> Column:
        """Return all anchors in order, each with its byte ``position`` and a 64-bit ``hash``."""
        return self._select(
            text, lambda kmer, pos: make_struct(position=pos, hash=F.xxhash64(kmer))
        )

    def fingerprint(self, text: Column) -> Column:
        """Return the sorted, distinct 32-bit hashes of all anchors.

        Falls back to hashing the whole text if it is empty or too short to contain an anchor.
        """
        hashes = F.sort_array(
            F.array_distinct(self._select(text, lambda kmer, _: F.hash(kmer)))
        )
        fallback = F.array(F.hash(text))
        return let(hashes, lambda arr: F.when(F.size(arr) > 0, arr).otherwise(fallback))

    def _select(
        self, text: Column, map_anchor: Callable[[Column, Column], Column]
    ) -> Column:
        """Return an array of ``map_anchor(kmer, position)`` for every anchor."""

        def scan_chunk(chunk: Column, offset: Column) -> Column:
            positions = F.sequence(F.lit(1), F.length(chunk) - (self.s - 1))
            hashes = F.transform(
                positions, lambda pos: F.hash(F.substring(chunk, pos, self.s))
            )
            return F.transform(
                let(hashes, self._closed_starts),
                lambda pos: map_anchor(
                    F.substring(chunk, pos + 1, self.k), offset + pos
                ),
            )

        def scan_text(text_bytes: Column) -> Column:
            def scan_at_offset(offset: Column) -> Column:
                chunk = F.substring(text_bytes, offset + 1, _CHUNK_BYTES + self.k - 1)
                return let(chunk, lambda x: scan_chunk(x, offset))

            offsets = F.sequence(
                F.lit(0), F.length(text_bytes) - self.k, F.lit(_CHUNK_BYTES)
            )
            anchors = F.flatten(F.transform(offsets, scan_at_offset))
            return F.when(F.length(text_bytes) >= self.k, anchors).otherwise(F.array())

        return let(text.cast("binary"), scan_text)

    def _closed_starts(self, hashes: Column) -> Column:
        """Return the start positions of k-mers whose first or last s-mer has the minimum hash."""
        last = self.k - self.s

        def position_if_closed(edge_min: Column, pos: Column) -> Column:
            # Right-nested ANDs short-circuit at the first smaller hash, which usually comes early.
            conditions = [edge_min <= hashes[pos + i] for i in range(1, last)]
            return F.when(
                reduce(lambda acc, cond: cond & acc, conditions, F.lit(True)), pos
            )

        firsts, lasts = (
            F.slice(hashes, start, F.size(hashes) - last) for start in (1, last + 1)
        )
        edge_mins = F.zip_with(
            firsts, lasts, lambda a, b: F.when(a < b, a).otherwise(b)
        )
        return F.array_compact(F.transform(edge_mins, position_if_closed))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints, from 0 to 1."""
    total_size = F.size(left) + F.size(right)
    intersection_size = F.size(F.array_intersect(left, right))
    return let(intersection_size, lambda overlap: ratio(overlap, total_size - overlap))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as a hex string with eight digits per anchor."""
    hex_values = F.transform(
        fingerprint, lambda value: F.hex(value.cast("bigint") + 2**31)
    )
    return F.array_join(
        F.transform(hex_values, lambda value: F.lpad(value, 8, "0")), ""
    )


def compare_neighbours(docs: DataFrame, syncmers: Syncmers = Syncmers()) -> DataFrame:
    """Compare each document with the next by id, such as consecutive snapshots of one page.

    Returns ``doc_id``, ``text``, ``next_text``, ``fingerprint`` and the similarity ``near_next``.
    See ``with_next_row`` for the ordering, including null and duplicate ids. Null text is treated
    as empty, and identical texts have similarity 1. Each text is fingerprinted once.
    """
    paired = with_next_row(docs, fingerprint=syncmers.fingerprint(F.col("text")))
    similarity = fingerprint_similarity(
        F.col("fingerprint"), F.col("next_fingerprint")
    ).alias("near_next")
    return paired.select("doc_id", "text", "next_text", "fingerprint", similarity)


def compare_revisions(
    df: DataFrame, revised_col: str, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Fingerprint the text in ``revised_col`` and compare it with each row's ``fingerprint``.

    Adds ``<revised_col>_fingerprint`` and the similarity ``near_<revised_col>``.
    """
    output_cols = f"{revised_col}_fingerprint", f"near_{revised_col}"

    def compare(revised_fp: Column) -> Column:
        return make_struct(
            **dict(
                zip(
                    output_cols,
                    (
                        revised_fp,
                        fingerprint_similarity(F.col("fingerprint"), revised_fp),
                    ),
                )
            )
        )

    comparison = let(syncmers.fingerprint(text_or_empty(revised_col)), compare)
    return df.drop(*output_cols).select("*", expand_struct(comparison))


def find_copied_passages(
    docs: DataFrame, syncmers: Syncmers = Syncmers(), min_anchors: int = 3
) -> DataFrame:
    """Find passages copied from earlier documents by matching anchor positions.

    Each anchor is joined only to its first occurrence in the corpus, so a widely copied passage
    costs one match per document. Anchors with the same ``shift`` and ``origin_id`` are grouped into
    one passage, with its ``start``, ``stop`` and ``n_anchors``. Rows with a null id are ignored,
    and duplicate rows count once.
    """
    valid_docs = docs.filter(F.isnotnull("doc_id"))
    anchors = valid_docs.select("doc_id", F.inline(syncmers.anchors(text_or_empty())))
    origins = anchors.groupBy("hash").agg(
        F.min(F.struct("doc_id", "position")).alias("origin")
    )
    origin = F.col("origin")
    position = F.col("position")
    shift = (position - origin["position"]).alias("shift")
    return (
        join_lookup(anchors, origins, ["hash"], spread_by=["doc_id"], how="inner")
        .filter(F.col("doc_id") != origin["doc_id"])
        .groupBy("doc_id", origin["doc_id"].alias("origin_id"), shift)
        .agg(
            F.min(position).alias("start"),
            (F.max(position) + syncmers.k).alias("stop"),
            F.count_distinct(position).alias("n_anchors"),
        )
        .filter(F.col("n_anchors") >= min_anchors)
    )
