"""Pair each document with the next one, shuffling the text only once."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.columns import make_struct
from tieout.llm.documents import let, text_or_empty, with_row_ids
from tieout.session import get_shuffle_partitions


def with_next_row(docs: DataFrame, **derived: Column) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``derived`` columns, with next-row values as ``next_<name>``.

    Rows are ordered as in ``with_row_ids``, and the last row wraps around to the first. They are
    range-partitioned by id, and the first row of each range is replicated to the previous range.
    The derived columns are computed after the shuffle.
    """
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    docs, row_id = with_row_ids(docs)
    df = docs.select(F.col(row_id).alias("id"), "doc_id", text_or_empty().alias("text"))
    partitioned_ids = df.select("id").repartitionByRange(num_partitions, "id")
    min_ids = sorted(
        row[1]
        for row in partitioned_ids.groupBy(F.spark_partition_id()).min("id").collect()
    )
    num_ranges = max(len(min_ids), 1)
    lower_bounds = F.from_json(F.lit(json.dumps(min_ids)), "array<bigint>")

    def assign_ranges(range_id: Column) -> Column:
        primary = make_struct(range=range_id, visiting=False)
        replica = make_struct(
            range=F.pmod(range_id - 1, F.lit(num_ranges)), visiting=True
        )
        return F.when(
            lower_bounds[range_id] == F.col("id"), F.array(primary, replica)
        ).otherwise(F.array(primary))

    window = Window.partitionBy("range").orderBy("visiting", "id")
    return (
        df.select(
            "*",
            F.inline(
                let(
                    _binary_search_floor(lower_bounds, num_ranges, F.col("id")),
                    assign_ranges,
                )
            ),
        )
        .repartitionById(num_ranges, "range")
        .sortWithinPartitions("range", "visiting", "id")
        .withColumns(derived)
        .withColumns(
            {f"next_{name}": F.lead(name).over(window) for name in ("text", *derived)}
        )
        .filter(~F.col("visiting"))
        .drop("id", "range", "visiting")
    )


def _binary_search_floor(sorted_array: Column, size: int, value: Column) -> Column:
    """Binary search ``sorted_array`` for the last index whose element is at most ``value``."""
    steps = F.lit([1 << bit for bit in reversed(range(size.bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, index + step) <= value, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)
