"""Analyze unmatched keys, which are present on only one side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tieout.distributed.graphs import find_connected_components
from tieout.distributed.joins import join_lookup
from tieout.distributed.ordering import numbered
from tieout.frames import null_safe_join, create_local_df
from tieout.functions.columns import all_of, named, make_struct
from tieout.functions.text import normalize_for_matching
from tieout.operators.comparison import Comparison
from tieout.operators.keys import is_from_side, union_sides
from tieout.operators.status import LEFT_ONLY, RIGHT_ONLY
from tieout.plans.definition import SIDES
from tieout.storage.scratch import materialize


def find_unmatched_key_ranges(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Find maximal ranges of consecutive keys that are all left-only or all right-only.

    Returns one row per range with its ``first_`` and ``last_`` key and ``key_count``. Keys from
    both sides are shuffled once, into sorted range partitions. Only unmatched keys are passed
    downstream, each with its position in the global key order.
    """
    key_cols = [named(name) for name in key]
    status = F.col("key_status")
    presence_flags = [
        F.when(F.bool_or(is_from_side(side)), True).alias(f"in_{side}")
        for side in SIDES
    ]
    keys_df = (
        union_sides(left, right, key_cols)
        .repartitionByRange(*key_cols)
        .groupBy(*key_cols)
        .agg(*presence_flags)
        .sortWithinPartitions(*key_cols)
        .select(
            F.struct(*key_cols).alias("key"),
            _unmatched_status().alias("key_status"),
            F.spark_partition_id().alias("slice"),
            F.monotonically_increasing_id().alias("place"),
        )
    )
    # Collapse each partition's matched keys into a single row holding their count.
    unmatched_key = F.when(status.isNotNull(), F.col("key")).alias("key")
    collapsed_df = materialize(
        keys_df.groupBy("slice", status, unmatched_key).agg(
            F.min("place").alias("place"), F.count("*").alias("keys")
        )
    )
    partition_stats = (
        collapsed_df.groupBy("slice").agg(F.min("place"), F.sum("keys")).collect()
    )
    offsets, preceding_count = [], 0
    for partition_id, first_row_id, key_count in sorted(partition_stats):
        offsets.append((partition_id, preceding_count - first_row_id))
        preceding_count += key_count
    offsets_df = F.broadcast(
        create_local_df(left.sparkSession, offsets, "slice int, shift bigint")
    )
    unmatched_df = collapsed_df.filter(status.isNotNull()).join(offsets_df, "slice")
    indexed_df = unmatched_df.select(
        "key", status, (F.col("place") + F.col("shift")).alias("position")
    )
    # Gaps and islands: global position minus per-status row number identifies a consecutive range.
    ranges_df = (
        numbered(indexed_df, ["key_status"], ["position"])
        .groupBy(status, F.col("position") - F.col("place"))
        .agg(
            F.min("key").alias("first"),
            F.max("key").alias("last"),
            F.count("*").alias("key_count"),
        )
    )
    bounds = [
        F.col(end)[name].alias(f"{end}_{name}")
        for end in ("first", "last")
        for name in key
    ]
    return ranges_df.select(*bounds, status, "key_count")


def find_renumbered_keys(comparison: Comparison, identity: Sequence[str]) -> DataFrame:
    """Match left-only keys to right-only rows on the ``identity`` columns (a natural key).

    All ``identity`` columns must be non-null and equal, ignoring case and surrounding spaces.
    ``verdict`` is lost if there is no candidate, renumbered for a one-to-one match (given in the
    ``new_`` key columns), and ambiguous otherwise. Candidates are counted, never joined pairwise.
    """
    identity_values = [
        _normalize_match_value(comparison, name, comparison.prevailing(name))
        for name in identity
    ]
    unmatched_df = materialize(
        comparison.pairs.filter(_unmatched_status().isNotNull()).select(
            F.struct(*comparison.key).alias("key"),
            F.isnotnull("in_left").alias("is_left"),
            F.when(
                all_of(v.isNotNull() for v in identity_values),
                F.struct(*identity_values),
            ).alias("identity"),
        )
    )
    identity_stats_df = (
        unmatched_df.filter(F.isnotnull("identity"))
        .groupBy("identity")
        .agg(
            F.count_if("is_left").alias("claimants"),
            F.count_if(~F.col("is_left")).alias("candidates"),
            F.min(F.when(~F.col("is_left"), F.col("key"))).alias("candidate"),
        )
    )
    candidate_count = F.coalesce("candidates", F.lit(0))
    is_one_to_one = (candidate_count == 1) & (F.col("claimants") == 1)
    verdict = (
        F.when(candidate_count == 0, "lost")
        .when(is_one_to_one, "renumbered")
        .otherwise("ambiguous")
    )
    new_key = F.when(is_one_to_one, F.col("candidate"))
    return join_lookup(
        unmatched_df.filter("is_left"),
        identity_stats_df,
        ["identity"],
        spread_by=["key"],
    ).select(
        "key.*",
        candidate_count.alias("candidate_count"),
        verdict.alias("verdict"),
        *[new_key[name].alias(f"new_{name}") for name in comparison.layout.key],
    )


def trace_missing_rows(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    document: Sequence[str],
    owner: str,
    owners: Comparison,
) -> DataFrame:
    """Return each left-only row's unique ``key`` and ``owner``, with flags for related records.

    ``document_arrived``: the right side has another row with the same ``document`` columns.
    ``owner_in_left``, ``owner_in_right``: the row's owner exists on that side of ``owners``.
    """
    key_cols = [named(name) for name in key]
    missing_df = materialize(
        null_safe_join(left, right, key, "left_anti").select(*key_cols, named(owner))
    )
    right_documents_df = right.select(
        *map(named, document), F.lit(True).alias("document_arrived")
    ).distinct()
    (owner_key,) = owners.key
    presence_flags = [F.col(f"in_{side}").alias(f"owner_in_{side}") for side in SIDES]
    owners_df = owners.pairs.select(owner_key.alias(owner), *presence_flags).filter(
        named(owner).isNotNull()
    )
    enriched_df = materialize(
        join_lookup(missing_df, right_documents_df, document, spread_by=key_cols)
    )
    flag_cols = ["document_arrived", "owner_in_left", "owner_in_right"]
    return join_lookup(enriched_df, owners_df, [owner], spread_by=key_cols).fillna(
        False, flag_cols
    )


def cluster_unmatched_keys(
    comparison: Comparison, columns: Sequence[str], max_keys_per_value: int
) -> DataFrame:
    """Assign each unmatched key to a connected component of keys that share contact values.

    Two keys are linked if they share a value in one of the text ``columns``, on either side,
    ignoring case and surrounding spaces. Values shared by more than ``max_keys_per_value`` keys,
    such as a dummy address, are treated as placeholders and ignored.
    Returns the component's minimum key, its size and its number of keys present on both sides.
    """
    (key,), (key_name,) = comparison.key, comparison.layout.key
    contacts = [
        make_struct(field=i, value=normalize_for_matching(comparison.value(side, name)))
        for i, name in enumerate(columns)
        for side in SIDES
    ]
    nodes_df = materialize(
        comparison.pairs.select(
            key.alias("node"),
            _unmatched_status().alias("key_status"),
            F.array_distinct(F.array(*contacts)).alias("contacts"),
        )
    )
    contacts_df = nodes_df.select("node", F.inline("contacts")).filter(
        F.isnotnull("value")
    )
    # Linking each node to the minimum node per value gives the same components as linking all pairs.
    shared_values_df = (
        contacts_df.groupBy("field", "value")
        .agg(F.min("node").alias("neighbour"), F.count("*").alias("holders"))
        .filter(F.col("holders").between(2, max_keys_per_value))
    )
    edges_df = join_lookup(
        contacts_df,
        shared_values_df,
        ["field", "value"],
        spread_by=["node"],
        how="inner",
    )
    labels_df = find_connected_components(edges_df.select("node", "neighbour"))

    is_unmatched = F.isnotnull("key_status")
    members_df = labels_df.join(nodes_df.drop("contacts"), "node")
    components_df = members_df.groupBy("group").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("group_size"),
        F.count_if(~is_unmatched).alias("paired_members"),
    )
    unmatched_df = nodes_df.filter(is_unmatched).join(labels_df, "node", "left")
    return join_lookup(
        unmatched_df, components_df, ["group"], spread_by=["node"]
    ).select(
        F.col("node").alias(key_name),
        "key_status",
        F.coalesce("group_id", "node").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("paired_members", F.lit(0)).alias("paired_members"),
    )


def _unmatched_status() -> Column:
    """Return an unmatched key's status, else null. Unlike the full status, reads no value columns."""
    return F.when(F.col("in_left") & F.isnull("in_right"), LEFT_ONLY).when(
        F.col("in_right") & F.isnull("in_left"), RIGHT_ONLY
    )


def _normalize_match_value(comparison: Comparison, name: str, value: Column) -> Column:
    is_text = isinstance(comparison.layout[name].data_type, StringType)
    return normalize_for_matching(value) if is_text else value
