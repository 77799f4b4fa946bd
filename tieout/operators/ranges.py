"""Find the key ranges where two tables differ, using checksums instead of a join."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.columns import any_of, named
from tieout.functions.times import floor_to_multiple
from tieout.functions.values import row_fingerprint
from tieout.operators.keys import row_counts, union_sides
from tieout.plans.definition import ComparisonDefinition
from tieout.plans.layout import Layout
from tieout.sources.staging import normalize_nulls

# Two independent 64-bit checksums per range.
_CHECKSUMS = ("checksum_0", "checksum_1")


def find_mismatched_ranges(
    left: DataFrame,
    right: DataFrame,
    definition: ComparisonDefinition,
    widths: Sequence[int],
) -> DataFrame:
    """Return the ranges of the first key column that contain changed or unmatched rows.

    The result has one row per ``range_width`` and ``range_start``, with each side's row count.
    Each width must be a multiple of the next, so narrower ranges nest within wider ones. The key
    must be unique and its first column must be an integer.

    Each row is hashed with its key, and the hashes from both sides are XORed per range, so
    matching rows cancel out. Only checksums are shuffled. The tables are scanned once at the
    narrowest width, and the results are rolled up into the wider ranges.
    """
    widths = sorted(set(widths), reverse=True)
    if any(wider % narrower for wider, narrower in pairwise(widths)):
        raise ValueError(f"each width must be a multiple of the next: {widths}")
    if definition.rules.numeric_tolerance is not None:
        raise ValueError("checksums cannot honour a numeric tolerance")
    layout = Layout(left.schema, right.schema, definition)
    layout.require_like_types()

    range_start = floor_to_multiple(
        named(layout.key[0]).cast("bigint"), widths[-1]
    ).alias("start")
    hashes = [
        row_fingerprint(
            left.schema, layout.key, layout.compared, definition.rules, seed
        ).alias(n)
        for seed, n in enumerate(_CHECKSUMS)
    ]
    checksums_df = (
        union_sides(
            normalize_nulls(left), normalize_nulls(right), [range_start, *hashes]
        )
        .groupBy("start")
        .agg(*row_counts(), *[F.bit_xor(name).alias(name) for name in _CHECKSUMS])
    )
    counts_differ = F.col("left_rows") != F.col("right_rows")
    has_mismatch = any_of([counts_differ, *(F.col(name) != 0 for name in _CHECKSUMS)])
    return (
        checksums_df.withColumn("range_width", F.explode(F.lit(widths)))
        .groupBy(
            "range_width",
            floor_to_multiple(F.col("start"), F.col("range_width")).alias(
                "range_start"
            ),
        )
        .agg(
            F.sum("left_rows").alias("left_rows"),
            F.sum("right_rows").alias("right_rows"),
            F.bool_or(has_mismatch).alias("disagrees"),
        )
        .filter("disagrees")
        .drop("disagrees")
    )
