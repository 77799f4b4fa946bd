"""Derive primary keys and table dependencies from a snapshot of database constraint metadata."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.distributed.graphs import compute_topological_levels
from tieout.distributed.joins import join_lookup
from tieout.frames import union_all
from tieout.functions.columns import all_of
from tieout.plans.definition import SIDES, Source
from tieout.storage.scratch import materialize

TABLE_KEY = ["connection_id", "owner_name", "table_name"]
CONSTRAINT_KEY = ["connection_id", "owner_name", "constraint_name"]

# Data dictionary constraint_type codes for primary and foreign keys.
PRIMARY_KEY, FOREIGN_KEY = "P", "R"


def _table_lookup_key(source: Source) -> tuple[str, str, str]:
    """Return the source's ``TABLE_KEY`` values. Data dictionaries store names in uppercase."""
    return source.connection, source.schema.upper(), source.table.upper()


@dataclass(frozen=True)
class KnownKeys:
    """Primary keys prefetched by ``DataDictionary.look_up``, indexed by table."""

    keys: dict[tuple[str, str, str], tuple[str, ...]]

    def declared_key(self, source: Source) -> tuple[str, ...]:
        """Return the source's primary key columns, or an empty tuple if it has none."""
        return self.keys.get(_table_lookup_key(source), ())


@dataclass(frozen=True)
class DataDictionary:
    """Constraint and constraint column metadata for any number of databases.

    ``constraints`` has connection_id, owner_name, constraint_name, table_name, constraint_type,
    constraint_status and, for foreign keys, r_owner_name and r_constraint_name. ``columns`` has
    the ``CONSTRAINT_KEY`` columns, column_name and column_position.
    """

    constraints: DataFrame
    columns: DataFrame

    def declared_keys(self) -> DataFrame:
        """Return each table's ordered ``key_columns`` and whether its primary key is ``enabled``."""
        pk_df = self.constraints.filter(F.col("constraint_type") == PRIMARY_KEY)
        columns_df = self.columns.select(
            *CONSTRAINT_KEY, "column_name", "column_position"
        )
        sort_key = F.struct(
            F.isnull("column_position"), "column_position", "column_name"
        )
        # collect_list is bounded here: databases limit a primary key to a few dozen columns.
        return (
            pk_df.join(columns_df, CONSTRAINT_KEY)
            .groupBy(*TABLE_KEY)
            .agg(
                F.sort_array(F.collect_list(sort_key))["column_name"].alias(
                    "key_columns"
                ),
                F.bool_and(F.col("constraint_status") == "ENABLED").alias("enabled"),
            )
        )

    def declared_key(self, source: Source) -> tuple[str, ...]:
        """Return the source's primary key columns, or an empty tuple if it has none."""
        return self.look_up([source]).declared_key(source)

    def look_up(self, sources: Iterable[Source]) -> KnownKeys:
        """Collect primary keys for a few sources, pushing filters down to both dictionary scans."""
        predicates = [
            F.col(c).isin(*set(v))
            for c, v in zip(TABLE_KEY, zip(*map(_table_lookup_key, sources)))
        ]
        if not predicates:
            return KnownKeys({})
        # Skip the table_name filter: columns join to their constraint regardless of table name.
        columns_df = self.columns.filter(all_of(predicates[:-1]))
        keys_df = DataDictionary(
            self.constraints.filter(all_of(predicates)), columns_df
        ).declared_keys()
        return KnownKeys(
            {row[: len(TABLE_KEY)]: tuple(row.key_columns) for row in keys_df.collect()}
        )

    def key_agreement(self, left_connection: str, right_connection: str) -> DataFrame:
        """Check whether two databases declare the same ordered primary key for each table."""
        connections = dict(zip(SIDES, (left_connection, right_connection)))
        tables_df = self.constraints.select(*TABLE_KEY).distinct()
        tables_df = tables_df.unionByName(
            self.declared_keys(), allowMissingColumns=True
        )
        agg_exprs = []
        for side, connection in connections.items():
            matches_connection = F.col("connection_id") == connection
            agg_exprs += [
                F.bool_or(matches_connection).alias(f"in_{side}"),
                F.max(F.when(matches_connection, F.col("key_columns"))).alias(
                    f"{side}_key"
                ),
            ]
        verdict = (
            F.when(~F.col("in_right"), "left_only")
            .when(~F.col("in_left"), "right_only")
            .when(F.isnull("left_key"), "no_key")
            .when(F.col("left_key") == F.col("right_key"), "resolved")
            .otherwise("key_mismatch")
        )
        key_cols = [
            F.array_join(f"{side}_key", ", ").alias(f"{side}_key") for side in SIDES
        ]
        return (
            tables_df.filter(F.col("connection_id").isin(*connections.values()))
            .groupBy("owner_name", "table_name")
            .agg(*agg_exprs)
            .select("owner_name", "table_name", *key_cols, verdict.alias("verdict"))
        )

    def resolve_keys(self, definitions_df: DataFrame) -> DataFrame:
        """Populate ``primary_key`` for registry definitions, keeping only those whose key is
        configured explicitly or declared identically by both sources."""
        unresolved_df = definitions_df.filter(F.size("primary_key") == 0)
        table_dfs = [
            unresolved_df.select(
                f"{s}_connection", F.upper(f"{s}_schema"), F.upper(f"{s}_table")
            )
            for s in SIDES
        ]
        constraints_df = self.constraints.join(
            union_all(table_dfs).toDF(*TABLE_KEY), TABLE_KEY, "left_semi"
        )
        keys_df = materialize(
            DataDictionary(constraints_df, self.columns).declared_keys()
        )
        resolved_df = definitions_df
        for side in SIDES:
            join_conditions = [
                F.col("connection_id") == F.col(f"{side}_connection"),
                F.col("owner_name") == F.upper(f"{side}_schema"),
                F.col("table_name") == F.upper(f"{side}_table"),
            ]
            side_keys_df = keys_df.select(
                *TABLE_KEY, F.col("key_columns").alias(f"{side}_key")
            )
            resolved_df = resolved_df.join(side_keys_df, join_conditions, "left").drop(
                *TABLE_KEY
            )
        key = F.when(F.size("primary_key") > 0, F.col("primary_key")).when(
            F.col("left_key") == F.col("right_key"), F.col("left_key")
        )
        resolved_df = resolved_df.withColumn("primary_key", key).select(
            definitions_df.columns
        )
        return resolved_df.filter(F.isnotnull("primary_key"))

    def dependencies(self) -> DataFrame:
        """Return distinct (``child``, ``parent``) foreign key edges, excluding self-references."""
        fk_df = self.constraints.filter(F.col("constraint_type") == FOREIGN_KEY).select(
            F.struct(*TABLE_KEY).alias("child"),
            "connection_id",
            F.col("r_owner_name").alias("owner_name"),
            F.col("r_constraint_name").alias("constraint_name"),
        )
        parents_df = self.constraints.select(
            *CONSTRAINT_KEY, F.struct(*TABLE_KEY).alias("parent")
        )
        edges_df = join_lookup(
            fk_df.distinct(),
            parents_df,
            CONSTRAINT_KEY,
            spread_by=["child"],
            how="inner",
        )
        return (
            edges_df.filter(F.col("child") != F.col("parent"))
            .select("child", "parent")
            .distinct()
        )

    def repair_order(self) -> DataFrame:
        """Return each table's ``parent_count`` and topological level (``wave``), parents first.

        ``wave`` is null for tables in or downstream of a foreign key cycle.
        """
        levels_df = compute_topological_levels(self.dependencies()).select(
            "child.*", "parent_count", "wave"
        )
        is_root = F.isnull("parent_count")
        return (
            self.constraints.select(*TABLE_KEY)
            .distinct()
            .join(levels_df, TABLE_KEY, "left")
            .select(
                *TABLE_KEY,
                F.coalesce("parent_count", F.lit(0)).alias("parent_count"),
                F.when(is_root, 0).otherwise(F.col("wave")).alias("wave"),
            )
        )
