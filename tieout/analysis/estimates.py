"""Low-cost approximate metrics to run before, or instead of, a full comparison."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tieout.frames import null_safe_join, create_local_df
from tieout.functions.columns import named, ratio, make_struct
from tieout.functions.values import row_fingerprint
from tieout.operators.comparison import Comparison
from tieout.operators.keys import IS_LEFT, is_from_side, union_sides
from tieout.operators.pairing import compare
from tieout.operators.status import MATCHING
from tieout.plans.definition import SIDES, ComparisonDefinition
from tieout.sources.staging import normalize_nulls
from tieout.storage.scratch import materialize

# Theta sketches of 2^16 hashes: about half a megabyte, with a standard error of 0.4%.
THETA_BITS = 16
# HyperLogLog sketches of 2^15 registers: a standard error of 0.6%.
HLL_BITS = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Pre-merge sketches into this many groups so that no task receives one per input partition.
NUM_MERGE_GROUPS = 256
# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def sketch_table(df: DataFrame, definition: ComparisonDefinition) -> DataFrame:
    """Summarize one side, independently of the other, in a single row of bounded size: its row
    count and theta sketches of its keys and of its full rows after text normalization.
    """
    if definition.rules.numeric_tolerance is not None:
        raise ValueError("sketches cannot honour a numeric tolerance")
    key_cols = definition.primary_key
    value_cols = sorted(set(df.columns) - {*key_cols, *definition.exclude_columns})
    schema_string = ", ".join(
        df.schema[name].simpleString() for name in (*key_cols, *value_cols)
    )
    hashed_df = normalize_nulls(df).select(
        row_fingerprint(df.schema, key_cols).alias("keys"),
        row_fingerprint(df.schema, key_cols, value_cols, definition.rules).alias(
            "contents"
        ),
    )
    partial_df = _group_for_partial_merge(hashed_df).agg(
        F.count("*").alias("total"),
        *[
            F.theta_sketch_agg(name, THETA_BITS).alias(name)
            for name in hashed_df.columns
        ],
    )
    return partial_df.agg(
        F.lit(schema_string).alias("columns"),
        F.coalesce(F.sum("total"), F.lit(0)).alias("total"),
        *[
            F.theta_union_agg(name, THETA_BITS).alias(name)
            for name in hashed_df.columns
        ],
    )


def estimate_overlap(left_sketch: DataFrame, right_sketch: DataFrame) -> DataFrame:
    """Estimate the total key, matched key and exact match counts from two table sketches."""
    columns = left_sketch.columns
    combined_df = union_sides(
        left_sketch, right_sketch, [F.col(name) for name in columns]
    ).agg(
        *[
            F.first(F.when(is_from_side(side), F.col(name)), ignorenulls=True).alias(
                f"{side}_{name}"
            )
            for side in SIDES
            for name in columns
        ]
    )

    def estimate_intersection(name: str) -> Column:
        return F.theta_sketch_estimate(
            F.theta_intersection(f"left_{name}", f"right_{name}")
        )

    # Keys are unique, so union and intersection add up to the exact totals. Only their ratio is
    # taken from the sketches, which is far more precise when the sides mostly overlap.
    union_size = F.theta_sketch_estimate(
        F.theta_union("left_keys", "right_keys", THETA_BITS + 1)
    )
    total_rows = F.col("left_total") + F.col("right_total")
    scale = ratio(total_rows, union_size + estimate_intersection("keys"), if_empty=0.0)
    matched_keys = F.least(
        F.round(estimate_intersection("keys") * scale).cast("bigint"),
        "left_total",
        "right_total",
    )
    exact_matches = F.when(
        F.col("left_columns") == F.col("right_columns"),
        F.least(
            F.round(estimate_intersection("contents") * scale).cast("bigint"),
            matched_keys,
        ),
    ).otherwise(
        F.raise_error("the sketches cover different columns; exclude the unshared ones")
    )
    return combined_df.select(
        "left_total",
        "right_total",
        (total_rows - matched_keys).alias("union_keys"),
        matched_keys.alias("matched_keys"),
        exact_matches.alias("exact_matches"),
    ).withColumn(
        "exact_match_rate", ratio(F.col("exact_matches"), F.col("union_keys"), 1.0)
    )


def estimate_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each side's exact null count and approximate distinct count per shared column."""
    shared_fields = [field for field in left.schema if field.name in right.columns]
    hashes, sketches = [], []
    for i, field in enumerate(shared_fields):
        alias = f"c{i}"
        value_hash = row_fingerprint(left.schema, values=[field.name])
        hashes.append(F.when(named(field.name).isNotNull(), value_hash).alias(alias))
        null_count = F.count_if(F.isnull(alias))
        sketch = F.hll_sketch_agg(alias, HLL_BITS)
        sketches.append(
            make_struct(column_name=field.name, nulls=null_count, sketch=sketch)
        )
    partial_df = (
        _group_for_partial_merge(union_sides(left, right, hashes), IS_LEFT)
        .agg(F.array(*sketches).alias("sketches"))
        .select(IS_LEFT, F.inline("sketches"))
    )
    null_counts, distinct_counts = [], []
    for side in SIDES:
        on_side = is_from_side(side)
        merged = F.hll_union_agg(
            F.when(on_side, F.col("sketch")), allowDifferentLgConfigK=True
        )
        null_counts.append(
            F.sum(F.when(on_side, F.col("nulls")).otherwise(0)).alias(f"{side}_nulls")
        )
        distinct_counts.append(F.hll_sketch_estimate(merged).alias(f"{side}_distinct"))
    # Add a placeholder row per column so that it appears even when both tables are empty.
    placeholder_df = create_local_df(
        left.sparkSession, [(f.name,) for f in shared_fields], "column_name string"
    )
    combined_df = partial_df.unionByName(placeholder_df, allowMissingColumns=True)
    return combined_df.groupBy("column_name").agg(*null_counts, *distinct_counts)


def estimate_match_rate(
    left: DataFrame,
    right: DataFrame,
    definition: ComparisonDefinition,
    one_in: int,
    *,
    seed: int = 0,
    enforced_key: bool = False,
) -> DataFrame:
    """Estimate the match rate and its 95% margin of error by sampling 1 / ``one_in`` of the keys.

    Rows are sampled by key hash before the join, so both sides select the same keys and only the
    sample is shuffled.
    """

    def sample_by_key(df: DataFrame) -> DataFrame:
        key_hash = row_fingerprint(df.schema, definition.primary_key, seed=seed)
        return normalize_nulls(df).filter(F.pmod(key_hash, F.lit(one_in)) == 0)

    comparison = compare(
        sample_by_key(left), sample_by_key(right), definition, enforced_key=enforced_key
    )
    key_count = F.count("*")
    match_count = F.count_if(comparison.status == MATCHING)
    rate = ratio(match_count, key_count)
    return comparison.pairs.agg(
        key_count.alias("sampled_keys"),
        match_count.alias("sampled_matches"),
        rate.alias("estimated_rate"),
        (Z_95 * F.sqrt(ratio(rate * (1 - rate), key_count))).alias("margin"),
    )


def estimate_gap_quantiles(
    comparison: Comparison,
    column: str,
    group_by: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return the count, named ``quantiles`` and maximum of a decimal column's absolute differences,
    over unequal non-null pairs per left value of ``group_by``. Quantiles are observed differences.
    """
    group_cols = [named(name) for name in group_by]
    left = comparison.left(column)
    right = comparison.right(column)
    diffs_df = materialize(
        comparison.paired()
        .filter(left != right)
        .select(
            *[comparison.left(n).alias(n) for n in group_by],
            F.abs(left - right).alias("gap"),
        )
    )
    diff = F.col("gap")
    diff_type = diffs_df.schema["gap"].dataType
    percentiles = F.percentile_approx(
        diff.cast("double"), list(quantiles.values()), QUANTILE_ACCURACY
    )
    estimates_df = (
        diffs_df.groupBy(*group_cols)
        .agg(
            F.count("*").alias("pair_count"),
            F.max(diff).alias("max_gap"),
            percentiles.alias("found"),
        )
        .select(
            *group_cols,
            "pair_count",
            "max_gap",
            F.posexplode("found").alias("place", "nearest"),
        )
    )
    # The sketch stores doubles (15 digits). Recover longer decimals by joining on their double.
    large_diffs_df = (
        diffs_df.filter(diff >= 10.0 ** (15 - diff_type.scale))
        .groupBy(*group_cols, diff.cast("double").alias("nearest"))
        .agg(F.min(diff).alias("gap"))
    )
    value = F.coalesce(diff, F.col("nearest").try_cast(diff_type))
    return (
        null_safe_join(estimates_df, large_diffs_df, [*group_by, "nearest"], "left")
        .groupBy(*group_cols, "pair_count")
        .agg(
            *[
                F.max(F.when(F.col("place") == i, value)).alias(q)
                for i, q in enumerate(quantiles)
            ],
            F.max("max_gap").alias("max_gap"),
        )
    )


def _group_for_partial_merge(df: DataFrame, *group_by: str) -> GroupedData:
    merge_group = F.pmod(F.spark_partition_id(), F.lit(NUM_MERGE_GROUPS))
    return df.withColumn("_tieout_split", merge_group).groupBy(
        "_tieout_split", *group_by
    )
