"""Adaptive prefix filtering to generate candidate pairs for a set similarity join.

If two identically ordered sets have a Jaccard similarity of at least t, their prefixes of
size - ceil(t * size) + m shingles overlap in at least m. A longer prefix means more postings to
scan, but requires more matches and so yields fewer candidates. Each set chooses its own m by
estimated cost, and a pair must reach the smaller of the two (Wang, Li and Feng, "Can we beat the
prefix filtering?", 2012).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.batches import Columns, rows_to_batches
from tieout.llm.shingles import RankedSet

MAX_MATCHES = 8
# Cost of verifying one shingle of a candidate, relative to scanning one posting.
VERIFY_COST = 0.1

SETS_SCHEMA = (
    "id bigint, size int, shared array<bigint>, prefix int, matches int, typical double,"
    " parity array<bigint>"
)
_PARITY_WORDS = 4


@dataclass(frozen=True)
class PrefixScheme:
    """Candidate filters for a Jaccard ``threshold``. None of them produces false negatives."""

    threshold: Fraction

    def describe(self, ranked_sets: Iterator[RankedSet]) -> Iterator[Columns]:
        """Build ``SETS_SCHEMA`` rows, skipping sets with too many unique shingles to match another.

        ``prefix`` is the number of ``shared`` shingles in the set's prefix, and ``typical`` is high
        if they are frequent. ``parity`` has one bit per shingle bucket, set if its count is odd.
        """
        rows = (
            (
                row_id,
                size,
                shared,
                *self._prefix(size, doc_freqs),
                _parity_bitmap(shared),
            )
            for row_id, size, shared, doc_freqs in ranked_sets
            if len(shared) >= self.threshold * size
        )
        return rows_to_batches(rows, 500)

    def choose_matches(self, size: int, doc_freqs: np.ndarray) -> int:
        """Choose m by extending the prefix while that lowers the scan and verification cost.

        ``doc_freqs`` holds the document frequency of each shared shingle, ascending. A set in m
        posting lists is still in m - j without the j longest, which bounds the candidate count.
        """
        min_overlap = ceil(self.threshold * size)
        scan_cost = np.cumsum(doc_freqs - 1.0)[len(doc_freqs) - min_overlap :][
            :MAX_MATCHES
        ]
        max_candidates = np.minimum.accumulate(
            scan_cost / np.arange(1, len(scan_cost) + 1)
        )
        total_cost = scan_cost + VERIFY_COST * size * max_candidates
        return int(np.argmax(np.diff(total_cost, append=np.inf) >= 0)) + 1

    def _prefix(self, size: int, doc_freqs: np.ndarray) -> tuple[int, int, float]:
        min_overlap = ceil(self.threshold * size)
        min_matches = self.choose_matches(size, doc_freqs)
        mean_log_freq = np.log(doc_freqs[: len(doc_freqs) - min_overlap + 1]).sum() / (
            size - min_overlap + 1
        )
        return len(doc_freqs) - min_overlap + min_matches, min_matches, mean_log_freq

    def is_enough(self, overlap: Column, size_sum: Column) -> Column:
        """Check whether two sets meet the Jaccard threshold, using exact integer arithmetic."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            overlap.cast("bigint") * (numerator + denominator)
            >= size_sum.cast("bigint") * numerator
        )

    def may_match_any(self, entry: Column, min_size: Column) -> Column:
        """Check whether this entry can pass ``may_match`` with any set of at least ``min_size``."""
        return self.is_enough(
            entry["rest"] + entry["matches"] - 1, entry["size"] + min_size
        )

    def may_match(self, a: Column, b: Column) -> Column:
        """Check whether two ``postings`` entries can be among the first matches of a similar pair.

        The overlap is at most the shorter remaining suffix plus the preceding matches. Each shingle
        unique to one set, and each differing parity bit, also counts as a known mismatch.
        """
        size_sum = a["size"] + b["size"]
        fields = [f"parity{i}" for i in range(_PARITY_WORDS)]
        mismatches = (
            a["own"]
            + b["own"]
            + sum(F.bit_count(a[field].bitwiseXOR(b[field])) for field in fields)
        )
        position_bound = (
            F.least(a["rest"], b["rest"]) + F.least(a["matches"], b["matches"]) - 1
        )
        shared_sizes = (entry["size"] - entry["own"] for entry in (a, b))
        return self.is_enough(
            F.least(
                position_bound, F.shiftright(size_sum - mismatches, 1), *shared_sizes
            ),
            size_sum,
        )


def postings(sets: DataFrame) -> DataFrame:
    """Explode each prefix into one row per ``shingle``, with an ``entry`` labelled by set id."""
    num_shared = F.size("shared")
    parity = F.col("parity")
    entry = F.struct(
        *("typical", "id", "size", "matches"),
        F.col("id").alias("label"),
        (F.col("size") - num_shared).alias("own"),
        (num_shared - F.col("place")).alias("rest"),
        *(parity[i].alias(f"parity{i}") for i in range(_PARITY_WORDS)),
    )
    prefix = F.posexplode(F.slice("shared", 1, F.col("prefix"))).alias(
        "place", "shingle"
    )
    return sets.select("*", prefix).select("shingle", entry.alias("entry"))


def candidates(posting_pairs: DataFrame) -> DataFrame:
    """Return id pairs (``low``, ``high``) whose entries ``a`` and ``b`` co-occur often enough."""
    a, b = F.col("a"), F.col("b")
    ids = a["id"], b["id"]
    return (
        posting_pairs.groupBy(
            F.least(*ids).alias("low"), F.greatest(*ids).alias("high")
        )
        .agg(
            (F.count("*") >= F.min(F.least(a["matches"], b["matches"]))).alias("enough")
        )
        .filter("enough")
        .drop("enough")
    )


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    num_buckets = 64 * _PARITY_WORDS
    parity_bits = np.bincount((shingles >> 32) % num_buckets, minlength=num_buckets) & 1
    return np.packbits(parity_bits).view(np.int64)
