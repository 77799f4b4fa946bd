"""Join two tables by key and assign each key a comparison status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.columns import all_of, any_of
from tieout.functions.values import numbers_differ, values_differ
from tieout.operators.comparison import Comparison, slot_name
from tieout.operators.keys import IS_LEFT, KeyStats, row_counts, compute_key_stats
from tieout.operators.status import AMBIGUOUS, classify
from tieout.plans.definition import SIDES, ComparisonDefinition
from tieout.plans.layout import Layout
from tieout.sources.staging import normalize_nulls


def compare(
    left: DataFrame,
    right: DataFrame,
    definition: ComparisonDefinition,
    *,
    enforced_key: bool = False,
    nan_as_null: bool = True,
    numbers_by_value: bool = False,
    census: KeyStats | None = None,
) -> Comparison:
    """Compare two tables according to ``definition``.

    All shared columns are compared, except key and excluded columns. The join uses raw key values
    and is null-safe. Raises, in this order, on an empty key, a missing key column, duplicate keys
    on the left or the right, and mismatched column types.

    Only the duplicate key check runs eagerly. To skip it, set ``enforced_key`` when both sources
    guarantee a unique, non-null key, or pass precomputed key statistics as ``census``.
    ``numbers_by_value`` allows comparing different numeric types (see ``numbers_differ``); detail
    rows keep each side's original types.
    """
    layout = Layout(left.schema, right.schema, definition, numbers_by_value)
    left, right = (normalize_nulls(df, nan=nan_as_null) for df in (left, right))
    nulls_can_pair = False
    if not enforced_key:
        census = census or compute_key_stats(left, right, layout.key)
        nulls_can_pair = census.require_unique().nulls_can_pair
    return pair_unique_keys(
        left, right, layout, definition, nulls_can_pair=nulls_can_pair
    )


def pair_unique_keys(
    left: DataFrame,
    right: DataFrame,
    layout: Layout,
    definition: ComparisonDefinition,
    *,
    nulls_can_pair: bool,
) -> Comparison:
    """Compare two tables with a full outer join. The key must be unique on each side."""
    layout.require_like_types()
    key_slots = [slot_name(layout, "left", name) for name in layout.key]
    right_key_aliases = {slot: f"right_{slot}" for slot in key_slots}
    left = _rename_to_slots(left, layout, "left").withColumn("in_left", F.lit(True))
    right = _rename_to_slots(right, layout, "right").withColumn("in_right", F.lit(True))
    # Use plain equality where it is equivalent, so bucketed tables can join without a shuffle.
    join_condition = all_of(
        (
            F.col(slot).eqNullSafe(F.col(alias))
            if nulls_can_pair
            else F.col(slot) == F.col(alias)
        )
        for slot, alias in right_key_aliases.items()
    )
    joined_df = (
        left.join(
            right.withColumnsRenamed(right_key_aliases), join_condition, "full_outer"
        )
        .withColumns(
            {slot: F.coalesce(slot, alias) for slot, alias in right_key_aliases.items()}
        )
        .drop(*right_key_aliases.values())
    )
    return _classify_pairs(joined_df, layout, definition)


def compare_despite_repeats(
    left: DataFrame, right: DataFrame, definition: ComparisonDefinition
) -> Comparison:
    """Compare two tables that may have duplicate keys, marking those keys as ``ambiguous``.

    Ambiguous keys are excluded from detail rows and totals, but prevent a MATCH state. ``pairs``
    also includes each key's ``left_rows`` and ``right_rows``. Using an aggregation instead of a
    join collapses duplicate keys before the shuffle and avoids join fan-out.
    """
    layout = Layout(left.schema, right.schema, definition)
    layout.require_like_types()
    left, right = (
        _rename_to_slots(normalize_nulls(df), layout, side).withColumn(
            IS_LEFT, F.lit(side == "left")
        )
        for side, df in zip(SIDES, (left, right))
    )
    value_slots = [
        slot_name(layout, side, name)
        for side in SIDES
        for name in layout.value_names(side)
    ]
    grouped_df = (
        left.unionByName(right, allowMissingColumns=True)
        .groupBy([slot_name(layout, "left", name) for name in layout.key])
        .agg(
            *row_counts(),
            *[F.first(slot, ignorenulls=True).alias(slot) for slot in value_slots],
        )
    )
    is_duplicate = F.greatest("left_rows", "right_rows") > 1
    side_flags = {
        f"in_{s}": F.when(~is_duplicate & (F.col(f"{s}_rows") == 1), True)
        for s in SIDES
    }
    return _classify_pairs(
        grouped_df.withColumns(side_flags), layout, definition, ambiguous=is_duplicate
    )


def _rename_to_slots(df: DataFrame, layout: Layout, side: str) -> DataFrame:
    return df.toDF(*[slot_name(layout, side, name) for name in layout.names[side]])


def _classify_pairs(
    joined_df: DataFrame,
    layout: Layout,
    definition: ComparisonDefinition,
    ambiguous: Column | None = None,
) -> Comparison:
    """Add a mismatch flag per compared column and derive each key's status."""
    in_left = F.col("in_left")
    in_right = F.col("in_right")
    in_both = in_left.isNotNull() & in_right.isNotNull()
    flags = {}
    for name in layout.compared:
        left, right = (F.col(slot_name(layout, side, name)) for side in SIDES)
        if (pair := layout[name]).is_retyped:
            types = pair.left_type, pair.right_type
            differs = numbers_differ(left, right, types, definition.rules)
        else:
            differs = values_differ(left, right, pair.data_type, definition.rules)
        flags[slot_name(layout, "differ", name)] = in_both & differs
    status = classify(in_left, in_right, any_of(map(F.col, flags)))
    if ambiguous is not None:
        status = F.when(ambiguous, AMBIGUOUS).otherwise(status)
    return Comparison(
        joined_df.withColumns(flags).withColumn("status", status), layout, definition
    )
