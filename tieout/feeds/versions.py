"""Compare two replicas of a table that are updated by a change data capture (CDC) feed.

A feed has one row per change: ``change_id``, ``side`` (left or right; others are ignored), the
table's key, ``op``, ``changed_at``, ``captured_at`` and the values after the change. Op D is a
delete and any other op is an upsert. Rows may be duplicated, late and out of order.

The latest change by ``changed_at``, then ``change_id``, wins. A *version* is a struct that sorts
in that order, so ``max`` selects the latest one. This is order-independent and idempotent, and
allows partial aggregation before the shuffle, however many changes one key has.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.columns import any_of, named, make_struct
from tieout.functions.values import canonicalize, values_differ
from tieout.operators.status import classify
from tieout.plans.definition import SIDES, Rules
from tieout.sources.staging import normalize_nulls

DELETE_OP = "D"
VERSION_COLUMNS = [f"{side}_version" for side in SIDES]


@dataclass(frozen=True)
class ReplicatedTable:
    """The initial snapshots of both sides, their unique, non-null ``key``, and the columns
    (``values``) that are included in the feed and compared."""

    left: DataFrame
    right: DataFrame
    key: tuple[str, ...]
    values: tuple[str, ...]
    rules: Rules = Rules()

    @property
    def key_columns(self) -> list[Column]:
        return [named(name) for name in self.key]

    @property
    def value_columns(self) -> list[Column]:
        return [named(name) for name in self.values]

    def normalize(self, df: DataFrame) -> DataFrame:
        """Apply the text rules to the value columns of a snapshot or feed."""
        types = {name: df.schema[name].dataType for name in self.values}
        return df.withColumns(
            {n: canonicalize(named(n), t, self.rules) for n, t in types.items()}
        )

    def normalized(self) -> ReplicatedTable:
        """Return a copy with both sides normalized, for use with a normalized feed."""
        left = self.normalize(self.left)
        right = self.normalize(self.right)
        return replace(
            self, left=left, right=right, rules=self.rules.for_numbers_only()
        )

    def start(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return both sides' initial versions for every key, or only those in ``keys_df``."""
        initial_version = make_struct(
            changed_at=None,
            change_id=None,
            present=True,
            values=F.struct(*self.value_columns),
        )
        side_dfs = []
        for df, version_col in zip((self.left, self.right), VERSION_COLUMNS):
            df = (
                df if keys_df is None else df.join(keys_df, list(self.key), "left_semi")
            )
            df = normalize_nulls(df)
            side_dfs.append(
                df.select(*self.key_columns, initial_version.alias(version_col))
            )
        return side_dfs[0].join(side_dfs[1], list(self.key), "full_outer")

    def changed_keys(self, feed_df: DataFrame) -> DataFrame:
        """Return the distinct keys that the feed changes on either side."""
        return (
            feed_df.filter(F.col("side").isin(*SIDES))
            .select(*self.key_columns)
            .distinct()
        )

    def newest(self, feed_df: DataFrame, *group_cols: Column) -> DataFrame:
        """Return both sides' latest versions per changed key and optional ``group_cols``.

        Use ``group_cols`` to group by time period. Also supports streaming input, where Spark
        keeps these two versions per key as state.
        """
        version = make_struct(
            changed_at=F.col("changed_at"),
            change_id=F.col("change_id"),
            present=F.col("op") != DELETE_OP,
            values=F.struct(*self.value_columns),
        )
        latest_versions = [
            F.max(F.when(F.col("side") == side, version)) for side in SIDES
        ]
        return (
            normalize_nulls(feed_df)
            .filter(F.col("side").isin(*SIDES))
            .groupBy(*self.key_columns, *group_cols)
            .agg(
                *[
                    expr.alias(name)
                    for expr, name in zip(latest_versions, VERSION_COLUMNS)
                ]
            )
        )

    def status(self, left: Column, right: Column) -> Column:
        """Return a key's comparison status given its left and right versions."""
        left_values = left["values"]
        right_values = right["values"]
        schema = self.left.schema
        differs = any_of(
            values_differ(
                left_values[name], right_values[name], schema[name].dataType, self.rules
            )
            for name in self.values
        )
        return classify(left["present"], right["present"], differs)

    def starting_statuses(self, initial_df: DataFrame | None = None) -> DataFrame:
        """Return each key's initial ``key_status``, from ``start`` or its precomputed result."""
        initial_df = self.start() if initial_df is None else initial_df
        status = self.status(*map(F.col, VERSION_COLUMNS))
        return initial_df.select(*self.key_columns, status.alias("key_status"))

    def statuses_after(
        self, latest_df: DataFrame, initial_df: DataFrame | None = None
    ) -> DataFrame:
        """Return ``key_status`` and ``last_changed_at`` per key in a stored result of ``newest``.

        Only these keys' initial rows are joined. When the keys are few, Spark broadcasts them, and
        the two tables are scanned but not shuffled. Pass a precomputed result of ``start`` as
        ``initial_df`` to avoid that scan.
        """
        if initial_df is None:
            initial_df = self.start(latest_df.select(*self.key_columns))
        initial_df = initial_df.withColumnsRenamed(
            {name: f"first_{name}" for name in VERSION_COLUMNS}
        )
        left, right = (F.coalesce(name, f"first_{name}") for name in VERSION_COLUMNS)
        return latest_df.join(initial_df, list(self.key), "left").select(
            *self.key_columns,
            self.status(left, right).alias("key_status"),
            F.greatest(left["changed_at"], right["changed_at"]).alias(
                "last_changed_at"
            ),
        )
