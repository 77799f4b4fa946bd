"""The result of a table comparison, with its summary counts and detail rows."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.distributed.ordering import take_ordered
from tieout.frames import unpivot
from tieout.functions.columns import count_true, make_unique_name, named, make_struct
from tieout.functions.values import format_as_string, canonicalize
from tieout.operators.status import DIFFERENT, MATCHING, status_counts, summary_metrics
from tieout.plans.definition import SIDES, ComparisonDefinition
from tieout.plans.layout import Layout


def slot_name(layout: Layout, prefix: str, name: str) -> str:
    """Return the internal name in ``pairs`` of a column's ``left`` value, ``right`` value or
    ``differ`` flag. Key columns are shared by both sides, so they ignore ``prefix``."""
    pair = layout[name]
    return f"key_{pair.slot}" if pair.in_key else f"{prefix}_{pair.slot}"


@dataclass(frozen=True)
class Comparison:
    """Two tables joined by key. All methods are lazy and trigger no Spark jobs.

    ``pairs`` has one row per distinct key from either side, with the left and right values, a
    mismatch flag per compared column and the key's ``status``. The ``in_left`` and ``in_right``
    flags are true or null. The schema is flat, so Spark can prune unused columns and simplify
    the full outer join to an inner, left or right join where the query allows.
    """

    pairs: DataFrame
    layout: Layout
    definition: ComparisonDefinition

    # Expressions over ``pairs``

    @property
    def key(self) -> list[Column]:
        """The key columns, aliased to their original names."""
        return [self.left(name).alias(name) for name in self.layout.key]

    @property
    def status(self) -> Column:
        """The key's status: matching, different, left_only or right_only."""
        return F.col("status")

    @property
    def is_paired(self) -> Column:
        """True if the key exists on both sides, otherwise null."""
        return F.col("in_left") & F.col("in_right")

    def value(self, side: str, name: str) -> Column:
        """Return a column's raw value on one side, or null if the key is missing from that side."""
        return F.col(slot_name(self.layout, side, name))

    def left(self, name: str) -> Column:
        return self.value("left", name)

    def right(self, name: str) -> Column:
        return self.value("right", name)

    def prevailing(self, name: str) -> Column:
        """Return the left value (even if null) when the left row exists, else the right value."""
        return F.when(F.col("in_left"), self.left(name)).otherwise(self.right(name))

    def normalized(self, name: str, value: Column) -> Column:
        """Apply this comparison's string normalization rules to a value of column ``name``."""
        return canonicalize(value, self.layout[name].data_type, self.definition.rules)

    def differs(self, name: str) -> Column:
        """Return a compared column's mismatch flag, which is false for unmatched keys."""
        self.layout.require_compared(name)
        return F.col(slot_name(self.layout, "differ", name))

    def changed_count(self) -> Column:
        """Return the number of compared columns that differ in each row."""
        return count_true(map(self.differs, self.layout.compared))

    def changed_names(self) -> Column:
        """Return the changed column names, comma-separated in left schema order, or null if none."""
        names = [F.when(self.differs(name), name) for name in self.layout.compared]
        return F.when(self.status == DIFFERENT, F.concat_ws(",", *names))

    def label(self, base_name: str) -> str:
        """Return an output column name that does not collide with any key column."""
        return make_unique_name(base_name, self.layout.key)

    # Rows

    def paired(self) -> DataFrame:
        """Return the rows of ``pairs`` whose key exists on both sides."""
        return self.pairs.filter(self.is_paired)

    def exceptions(self) -> DataFrame:
        """Return the rows of ``pairs`` whose status is not ``matching``."""
        return self.pairs.filter(self.status != MATCHING)

    def key_status(self, *statuses: str, **extra_columns: Column) -> DataFrame:
        """Return keys with ``key_status`` and ``extra_columns``, optionally filtered by status."""
        df = self.pairs.filter(self.status.isin(*statuses)) if statuses else self.pairs
        columns = {"key_status": self.status, **extra_columns}
        return df.select(
            *self.key, *[c.alias(self.label(name)) for name, c in columns.items()]
        )

    def left_only(self, limit: int | None = None) -> DataFrame:
        """Return full rows whose key is only on the left, optionally the first ``limit`` by key."""
        return self.limited(self._one_sided("left", "right"), limit)

    def right_only(self, limit: int | None = None) -> DataFrame:
        """Return full rows whose key is only on the right, optionally the first ``limit`` by key."""
        return self.limited(self._one_sided("right", "left"), limit)

    def column_differences(self, name: str, limit: int | None = None) -> DataFrame:
        """Return the key, ``left_value`` and ``right_value`` for each mismatch in one column."""
        mismatched_df = self.paired().filter(self.differs(name))
        values = [
            self.value(side, name).alias(self.label(f"{side}_value")) for side in SIDES
        ]
        return self.limited(mismatched_df.select(*self.key, *values), limit)

    def changed_cells(self, with_values: bool = True) -> DataFrame:
        """Return one row per key and changed ``column_name``, optionally with values as strings."""
        name_alias = self.label("column_name")
        value_aliases = {
            side: self.label(f"{side}_value") for side in SIDES if with_values
        }
        cells = []
        for name in self.layout.compared:
            fields = {name_alias: name}
            for side, alias in value_aliases.items():
                fields[alias] = format_as_string(
                    self.value(side, name), self.layout[name].data_type
                )
            cells.append(F.when(self.differs(name), make_struct(**fields)))
        if not cells:
            placeholders = [
                F.lit("").alias(alias)
                for alias in (name_alias, *value_aliases.values())
            ]
            return self.pairs.select(*self.key, *placeholders).filter(F.lit(False))
        return unpivot(self.paired(), cells, keep=self.key)

    def limited(self, df: DataFrame, limit: int | None) -> DataFrame:
        """Return the first ``limit`` rows in ascending key order, or all rows if it is None."""
        if limit is None:
            return df
        return take_ordered(df, [named(name) for name in self.layout.key], limit)

    # Counts

    def aggregates(self) -> list[Column]:
        """Return the aggregate expressions over ``pairs`` that ``ComparisonCounts`` expects."""
        per_column = [F.count_if(self.differs(name)) for name in self.layout.compared]
        differences = F.array(*per_column).cast("array<bigint>").alias("differences")
        return [F.count("*").alias("keys"), *status_counts(self.status), differences]

    def tally(self, counts: DataFrame | None = None) -> ComparisonCounts:
        """Aggregate all counts in one pass over ``pairs``, or reuse precomputed ``aggregates``."""
        return ComparisonCounts(
            self.pairs.agg(*self.aggregates()) if counts is None else counts,
            self.layout,
        )

    def summary(self) -> DataFrame:
        """Return one row with totals, exception counts, ``exact_match_rate`` and ``state``."""
        return self.tally().summary()

    def changed_columns(self) -> DataFrame:
        """Return the difference count for each compared column with at least one difference."""
        return self.tally().changed_columns()

    def for_evidence(self) -> Comparison:
        """Return a copy for persisting, with values that detail outputs do not need set to null.

        Only unmatched rows and mismatched cells retain their values.
        """
        masked_columns = {}
        for side in SIDES:
            is_unmatched = self.status == f"{side}_only"
            for name in self.layout.value_names(side):
                keep = (
                    is_unmatched | self.differs(name)
                    if name in self.layout.compared
                    else is_unmatched
                )
                masked_columns[slot_name(self.layout, side, name)] = F.when(
                    keep, self.value(side, name)
                )
        return replace(self, pairs=self.pairs.withColumns(masked_columns))

    def _one_sided(self, side: str, other_side: str) -> DataFrame:
        unmatched_df = self.pairs.filter(
            F.col(f"in_{side}") & F.isnull(f"in_{other_side}")
        )
        df = unmatched_df.select(
            [self.value(side, n).alias(n) for n in self.layout.names[side]]
        )
        # Keys of different types were widened to a common type for the join, so cast them back.
        widened_keys = [
            self.layout[name]
            for name in self.layout.key
            if self.layout[name].is_retyped
        ]
        return df.withColumns(
            {p.name: named(p.name).cast(p.type_on(side)) for p in widened_keys}
        )


@dataclass(frozen=True)
class ComparisonCounts:
    """A single row of counts: total keys, keys per status and differences per column."""

    counts: DataFrame
    layout: Layout

    def summary(self) -> DataFrame:
        """Return one row with totals, exception counts, ``exact_match_rate`` and ``state``."""
        return self.counts.select(summary_metrics(F.col("keys")))

    def column_counts(self) -> DataFrame:
        """Return each compared column with its left schema ``ordinal`` and ``difference_count``."""
        names = self.layout.compared
        ordinals = [self.layout[name].left_position for name in names]
        columns = F.arrays_zip(
            F.lit(names).cast("array<string>").alias("column_name"),
            F.lit(ordinals).cast("array<int>").alias("ordinal"),
            F.col("differences").alias("difference_count"),
        )
        return self.counts.select(F.inline(columns))

    def changed_columns(self) -> DataFrame:
        """Return the rows of ``column_counts`` with at least one difference."""
        return self.column_counts().filter(F.col("difference_count") > 0)
