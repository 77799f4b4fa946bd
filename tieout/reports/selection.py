"""Deterministic top-N selection and sampling of comparison exceptions, with total counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.distributed.ordering import take_ordered_per_group
from tieout.frames import unpivot
from tieout.functions.columns import named, make_struct
from tieout.operators.comparison import Comparison
from tieout.operators.status import LEFT_ONLY, RIGHT_ONLY
from tieout.reports.sheets import LEFT_ONLY_SHEET, RIGHT_ONLY_SHEET, sheet_names


def lowest_keys_per_sheet(comparison: Comparison, limit: int) -> DataFrame:
    """Return the ``limit`` lowest keys per evidence sheet, using a single join for all sheets.

    ``row_no`` is the key's row number within its sheet, and ``total_rows`` is the sheet's row
    count before the limit is applied. Increasing the limit only adds rows.
    """
    sheet_filters = {
        LEFT_ONLY_SHEET: comparison.status == LEFT_ONLY,
        RIGHT_ONLY_SHEET: comparison.status == RIGHT_ONLY,
        **{
            s: comparison.differs(c)
            for c, s in sheet_names(comparison.layout.compared).items()
        },
    }
    labels = [
        F.when(cond, make_struct(sheet_name=name))
        for name, cond in sheet_filters.items()
    ]
    keys_df = unpivot(comparison.pairs, labels, keep=comparison.key)
    key_cols = [named(name) for name in comparison.layout.key]
    top_df = take_ordered_per_group(
        keys_df, ["sheet_name"], key_cols, limit, "row_no", "total_rows"
    )
    return top_df.select(
        "sheet_name", F.col("row_no").cast("int"), *key_cols, "total_rows"
    )


def sample_exceptions(
    comparison: Comparison, group_by: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` exceptions per stratum of status and coalesced ``group_by`` values.

    Selects the keys with the lowest hashes, so sampling is uniform within each stratum and
    deterministic for a given input and seed, regardless of row order or partitioning.
    """
    key_cols = [named(name) for name in comparison.layout.key]
    strata = ["key_status", *group_by]
    exceptions_df = comparison.exceptions().select(
        comparison.status.alias("key_status"),
        *[comparison.prevailing(name).alias(name) for name in group_by],
        *comparison.key,
    )
    hashed_df = exceptions_df.withColumn(
        "_tieout_lot", F.xxhash64(F.lit(seed), *key_cols)
    )
    sample_df = take_ordered_per_group(
        hashed_df, strata, ["_tieout_lot", *key_cols], size, "sample_no"
    )
    return sample_df.select(
        *map(named, strata), F.col("sample_no").cast("int"), *key_cols, "group_size"
    )
