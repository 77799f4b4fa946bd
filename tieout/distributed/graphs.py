"""Iterative graph algorithms: root finding, topological levels and connected components.

Each iteration is a join whose result is written to the shared checkpoint directory. This truncates
lineage and limits the cost of a lost executor to one iteration. Iterations process only unresolved
rows and use ``join_lookup``, so a node with a high in-degree does not skew a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.distributed.joins import join_lookup
from tieout.frames import union_all, unpivot
from tieout.functions.columns import make_struct
from tieout.storage.scratch import TemporaryTable, materialize

ONE_TASK_EDGES = 1_000_000


def find_roots(links: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` to a DataFrame with one row per ``node`` and its ``parent``.

    A root is a node whose parent is null or does not exist. Both columns are null for a node whose
    path leads into a cycle.

    Uses pointer jumping: each iteration points every unresolved node at its ancestor's ancestor,
    doubling the distance covered, so depth *d* takes about log2(*d*) iterations. If an iteration
    resolves no nodes, only cycles remain.
    """
    node_count = links.count()
    checkpoints = [TemporaryTable(_init_ancestors(links, node_count))]
    is_resolved, resolved_dfs = F.col("settled"), []
    while True:
        current = checkpoints[-1].rows
        all_nodes = union_all([*resolved_dfs, current])
        resolved_count, unresolved_count = current.agg(
            F.count_if(is_resolved), F.count_if(~is_resolved)
        ).first()
        if not resolved_count or not unresolved_count:
            break
        # Most nodes are roots, so exclude them from the join. An unmatched ancestor is a root.
        non_roots = all_nodes.filter(F.col("depth") > 0).drop("parent")
        updated = join_lookup(
            current.filter(~is_resolved),
            non_roots.toDF("ancestor", "beyond", "further", "arrived"),
            ["ancestor"],
            spread_by=["node"],
            row_count=unresolved_count,
            table_rows=node_count,
        ).select(
            "node",
            "parent",
            F.coalesce("beyond", "ancestor").alias("ancestor"),
            (F.col("depth") + F.zeroifnull("further")).alias("depth"),
            F.coalesce("arrived", F.lit(True)).alias("settled"),
        )
        resolved_dfs.append(current.filter(is_resolved))
        checkpoints.append(TemporaryTable(updated))
    root = F.when(is_resolved, F.col("ancestor")).alias("root")
    depth = F.when(is_resolved, F.col("depth")).cast("int").alias("depth")
    return _materialize_and_clean_up(
        all_nodes.select("node", "parent", root, depth), checkpoints
    )


def _init_ancestors(links: DataFrame, node_count: int) -> DataFrame:
    """Initialize ``ancestor`` to each node's parent. Roots point to themselves and are resolved."""
    nodes = links.select(F.col("node").alias("parent"), F.lit(True).alias("known"))
    with_parent = links.filter(F.isnotnull("parent"))
    joined = join_lookup(
        with_parent, nodes, ["parent"], spread_by=["node"], table_rows=node_count
    )
    is_root = F.isnull("known")
    return joined.unionByName(
        links.filter(F.isnull("parent")), allowMissingColumns=True
    ).select(
        "node",
        "parent",
        F.when(is_root, F.col("node")).otherwise(F.col("parent")).alias("ancestor"),
        F.when(is_root, 0).otherwise(1).cast("bigint").alias("depth"),
        is_root.alias("settled"),
    )


def compute_topological_levels(edges: DataFrame) -> DataFrame:
    """Return the ``parent_count`` and topological level (``wave``) of each ``child``.

    The child-parent edges must be distinct. Nodes without parents are at level 0 and are omitted.
    Any other node's level is its parents' maximum plus one, or null if it is in or depends on a
    cycle.

    Iterates on lower bounds: a child is at least ``waves`` levels after ``parent``, or after level
    0 if the parent is null. A bound with a non-null parent is unresolved. If an iteration resolves
    no bounds, only cycles remain.
    """
    edge_table = TemporaryTable(edges)
    edge_count = edge_table.rows.count()
    bounds = edge_table.rows.select(
        "child", "parent", F.lit(1).cast("bigint").alias("waves")
    )
    is_unresolved = F.isnotnull("parent")
    checkpoints = []
    while True:
        checkpoints.append(TemporaryTable(_tightened(bounds, edge_count)))
        if len(checkpoints) > 1:
            checkpoints.pop(0).remove()
        bounds = checkpoints[-1].rows
        resolved_count, unresolved_count = bounds.agg(
            F.count_if("closed"), F.count_if(is_unresolved)
        ).first()
        if not resolved_count or not unresolved_count:
            break
    level = F.when(~F.bool_or(is_unresolved), F.max("waves")).cast("int").alias("wave")
    parent_counts = edge_table.rows.groupBy("child").agg(
        F.count("*").alias("parent_count")
    )
    return _materialize_and_clean_up(
        parent_counts.join(bounds.groupBy("child").agg(level), "child"),
        [edge_table, *checkpoints],
    )


def _tightened(bounds: DataFrame, edge_count: int) -> DataFrame:
    """Replace each bound with its parent's bounds if at most one of those is unresolved.

    This resolves at least one level and halves every chain without increasing the number of
    unresolved bounds. See the rake and compress steps in Miller and Reif, "Parallel tree
    contraction" (1985).
    """
    is_unresolved = F.isnotnull("parent")
    distance = F.col("waves")
    parent_bounds = bounds.groupBy(F.col("child").alias("via")).agg(
        F.count_if(is_unresolved).alias("open_bounds"),
        F.max(F.when(~is_unresolved, distance)).alias("known_waves"),
        F.max(F.when(is_unresolved, F.struct("parent", "waves"))).alias("onward"),
    )
    unresolved = bounds.filter(is_unresolved).select(
        "child", F.col("parent").alias("via"), distance
    )
    joined = join_lookup(
        unresolved, parent_bounds, ["via"], spread_by=["child"], table_rows=edge_count
    )

    unresolved_count = F.zeroifnull("open_bounds")
    min_level = distance + F.zeroifnull("known_waves")
    ancestor_distance = distance + F.col("onward.waves")
    new_bounds = [
        F.when(
            unresolved_count <= 1,
            make_struct(parent=None, waves=min_level, closed=unresolved_count == 0),
        ),
        F.when(
            unresolved_count == 1,
            make_struct(
                parent=F.col("onward.parent"), waves=ancestor_distance, closed=False
            ),
        ),
        F.when(
            unresolved_count > 1,
            make_struct(parent=F.col("via"), waves=distance, closed=False),
        ),
    ]
    already_resolved = bounds.filter(~is_unresolved).select(
        "child", "parent", distance, F.lit(False)
    )
    # No level can exceed the edge count. Without this cap, distances in a cycle would keep doubling.
    max_distance = F.least(F.max(distance), F.lit(edge_count))
    return (
        unpivot(joined, new_bounds, keep=["child"])
        .union(already_resolved)
        .groupBy("child", "parent")
        .agg(max_distance.alias("waves"), F.bool_or("closed").alias("closed"))
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected component (``group``).

    The edges (``node``, ``neighbour``) are undirected. Two nodes share a label if and only if a
    path connects them. Nodes with only self-loops are omitted.

    Each iteration contracts every node into the neighbour with the lowest hash, unless its own is
    lowest, and keeps the edges between distinct contracted nodes. Reseeding the hash each iteration
    shrinks the graph by a constant factor regardless of its shape (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). Once at most ``ONE_TASK_EDGES`` edges
    remain, they are processed in a single task to save several more iterations.
    """
    node = F.col("node")
    neighbour = F.col("neighbour")
    both_directions = F.array(
        make_struct(node=node, neighbour=neighbour),
        make_struct(node=neighbour, neighbour=node),
    )
    checkpoints, contractions = [], []
    for seed in count():
        symmetric_edges = (
            edges.filter(node != neighbour).select(F.inline(both_directions)).distinct()
        )
        checkpoints.append(TemporaryTable(symmetric_edges))
        edges = checkpoints[-1].rows
        edge_count = edges.count()
        if edge_count <= ONE_TASK_EDGES:
            break
        endpoints = [
            make_struct(rank=F.xxhash64(F.lit(seed), col), id=col)
            for col in (node, neighbour)
        ]
        representatives = edges.groupBy("node").agg(
            F.min(F.least(*endpoints))["id"].alias("group")
        )
        checkpoints.append(TemporaryTable(representatives))
        contractions.append((checkpoints[-1].rows, edge_count))
        edges = edges.filter(node < neighbour)
        for _ in ("node", "neighbour"):
            edges = join_lookup(
                edges,
                checkpoints[-1].rows,
                ["node"],
                spread_by=[neighbour],
                table_rows=edge_count,
            )
            edges = edges.select(
                neighbour.alias("node"), F.col("group").alias("neighbour")
            )
            edges = edges.distinct()

    # Propagate the final labels back through the contractions, starting with the last (smallest).
    labels = _find_components_in_single_task(edges)
    for contraction, edge_count in reversed(contractions):
        final_labels = labels.toDF("group", "final")
        joined = join_lookup(
            contraction,
            final_labels,
            ["group"],
            spread_by=[node],
            table_rows=edge_count,
        )
        label = F.coalesce("final", "group").alias("group")
        checkpoints.append(TemporaryTable(joined.select(node, label)))
        labels = checkpoints[-1].rows
    return _materialize_and_clean_up(labels, checkpoints)


def _find_components_in_single_task(edges: DataFrame) -> DataFrame:
    """Label connected components in a single task using union-find with path halving."""

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = [column for batch in batches for column in batch.columns]
        if not endpoints:
            return
        encoded = pa.concat_arrays(endpoints[::2] + endpoints[1::2]).dictionary_encode()
        parent = list(range(len(encoded.dictionary)))

        def find_root(node: int) -> int:
            while parent[node] != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for src, dst in encoded.indices.to_numpy().reshape(2, -1).T.tolist():
            parent[find_root(src)] = find_root(dst)
        # Label each component with its minimum node so that task retries are deterministic.
        min_node_by_root: dict[int, int] = {}
        sorted_nodes = pc.sort_indices(encoded.dictionary).to_pylist()
        labels = [
            min_node_by_root.setdefault(find_root(node), node) for node in sorted_nodes
        ]
        yield pa.record_batch(
            list(map(encoded.dictionary.take, (sorted_nodes, labels))),
            ["node", "group"],
        )

    canonical_edges = edges.filter(F.col("node") < F.col("neighbour")).toDF(
        "node", "group"
    )
    return canonical_edges.coalesce(1).mapInArrow(
        label_components, canonical_edges.schema
    )


def _materialize_and_clean_up(
    result: DataFrame, checkpoints: list[TemporaryTable]
) -> DataFrame:
    """Materialize the result, then delete the intermediate checkpoints."""
    result = materialize(result)
    for table in checkpoints:
        table.remove()
    return result
