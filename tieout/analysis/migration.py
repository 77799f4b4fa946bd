"""Validate a data migration in which some values are expected to change."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.distributed.joins import join_lookup
from tieout.frames import unpivot
from tieout.functions.columns import any_of, make_struct
from tieout.functions.text import null_if_empty
from tieout.functions.times import SECOND, epoch_micros, floor_to_multiple
from tieout.operators.comparison import Comparison, slot_name
from tieout.operators.status import DIFFERENT, LEFT_ONLY, RIGHT_ONLY
from tieout.plans.definition import SIDES
from tieout.reports.sheets import (
    LEFT_ONLY_SHEET,
    RIGHT_ONLY_SHEET,
    SUMMARY,
    sheet_names,
)
from tieout.session import parallel_map
from tieout.storage.files import AnyPath, Location, OwnedFolder
from tieout.storage.scratch import TemporaryTable, materialize

# Status of a pair whose mismatches are all explained by expected conversions.
EXPLAINED = "explained"


@dataclass(frozen=True)
class CodeMapping:
    """Mapping from old to new ``codes``. The comparison's text normalization rules apply."""

    codes: Mapping[Any, Any]


@dataclass(frozen=True)
class IdMapping:
    """ID lookup table. ``ids`` has two columns: the old ID (must be unique) and the new ID."""

    ids: DataFrame


@dataclass(frozen=True)
class DecimalRounding:
    """Rounding to ``places`` decimal places. Exact ties may round in either direction."""

    places: int


@dataclass(frozen=True)
class TimestampTruncation:
    """Truncation of timestamps down to a multiple of ``seconds``."""

    seconds: int = 1


Conversion = CodeMapping | IdMapping | DecimalRounding | TimestampTruncation


@dataclass(frozen=True)
class MigrationValidationResult:
    """A migration's exceptions. ``remaining`` flags only unexplained mismatches as different."""

    remaining: Comparison
    conversions: Mapping[str, Conversion]

    def explained(self, name: str) -> Column:
        """Return whether the column has a mismatch that its expected conversion explains."""
        flag_col = slot_name(self.remaining.layout, EXPLAINED, name)
        return F.col(flag_col) if name in self.conversions else F.lit(False)

    def key_status(self) -> DataFrame:
        """Return each exception with its status, ``explained_columns`` and ``open_columns``."""

        def concat_column_names(predicate) -> Column:
            names = [
                F.when(predicate(name), name) for name in self.remaining.layout.compared
            ]
            return null_if_empty(F.concat_ws(",", *names))

        return self.remaining.key_status(
            explained_columns=concat_column_names(self.explained),
            open_columns=concat_column_names(self.remaining.differs),
        )

    def summary(self) -> DataFrame:
        """Count explained and open mismatches per column, with a global ``anything_remains`` flag."""
        status = self.remaining.status
        column_aggs = [
            make_struct(
                column_name=name,
                explained_count=F.count_if(self.explained(name)),
                open_count=F.count_if(self.remaining.differs(name)),
            ).alias(f"column_{i}")
            for i, name in enumerate(self.remaining.layout.compared)
        ]
        global_aggs = [
            F.count_if(status == s).alias(s) for s in (LEFT_ONLY, RIGHT_ONLY)
        ]
        global_aggs.append(
            (F.count_if(status != EXPLAINED) > 0).alias("anything_remains")
        )
        counts_df = self.remaining.pairs.agg(*global_aggs, *column_aggs)
        global_cols = counts_df.columns[: len(global_aggs)]
        struct_cols = counts_df.columns[len(global_aggs) :]
        return unpivot(counts_df, map(F.col, struct_cols), keep=global_cols)

    def write(self, folder: AnyPath) -> None:
        """Overwrite ``folder/acceptance`` with the summary, ID mappings and open exceptions."""
        remaining = self.remaining
        spark = self.remaining.pairs.sparkSession
        target = OwnedFolder(
            Location(spark, folder), "acceptance", "an acceptance"
        ).start_afresh()
        summary_df = (target / SUMMARY).create_rows(self.summary())
        open_cols = [row.column_name for row in summary_df.collect() if row.open_count]
        sheets = {
            LEFT_ONLY_SHEET: remaining.left_only(),
            RIGHT_ONLY_SHEET: remaining.right_only(),
        }
        sheets |= {
            s: remaining.column_differences(n)
            for n, s in sheet_names(open_cols).items()
        }
        outputs = {f"evidence/{sheet}": df for sheet, df in sheets.items()}
        for name, sheet in sheet_names(self.conversions).items():
            if isinstance(conversion := self.conversions[name], IdMapping):
                outputs[f"ids/{sheet}"] = conversion.ids
        parallel_map(
            spark, lambda path: (target / path).create_rows(outputs[path]), outputs
        )


def validate_migration(
    comparison: Comparison, conversions: Mapping[str, Conversion]
) -> MigrationValidationResult:
    """Classify mismatches as explained or open using the per-column ``conversions``.

    A mismatch is explained if both values are non-null and the conversion maps left to right.
    Unconverted values still count as matches. Only exceptions are joined to the ID lookup tables.
    """
    layout = comparison.layout
    with TemporaryTable(comparison.exceptions()) as pairs_df:
        for name, conversion in conversions.items():
            differs = comparison.differs(name)
            pairs_df, matches_conversion = _check_conversion(
                pairs_df, comparison, name, conversion
            )
            is_explained = differs & matches_conversion.eqNullSafe(True)
            flags = {EXPLAINED: is_explained, "differ": differs & ~is_explained}
            pairs_df = pairs_df.withColumns(
                {slot_name(layout, f, name): flags[f] for f in flags}
            )
        has_open_mismatch = any_of(map(comparison.differs, layout.compared))
        is_fully_explained = (comparison.status == DIFFERENT) & ~has_open_mismatch
        status = F.when(is_fully_explained, EXPLAINED).otherwise(comparison.status)
        classified_df = materialize(pairs_df.withColumn("status", status))
    return MigrationValidationResult(
        replace(comparison, pairs=classified_df), conversions
    )


def _check_conversion(
    pairs_df: DataFrame, comparison: Comparison, name: str, conversion: Conversion
) -> tuple[DataFrame, Column]:
    """Return the pairs, joined to any required lookup, and a predicate: left converts to right."""
    left, right = (
        comparison.normalized(name, comparison.value(side, name)) for side in SIDES
    )
    match conversion:
        case CodeMapping(codes):
            old, new = (
                [comparison.normalized(name, F.lit(code)) for code in side_codes]
                for side_codes in (codes.keys(), codes.values())
            )
            return pairs_df, any_of(
                (left == a) & (right == b) for a, b in zip(old, new)
            )
        case IdMapping(ids):
            old, new = (
                slot_name(comparison.layout, role, name) for role in ("left", "new")
            )
            lookup_df = ids.toDF(old, new)
            pairs_df = join_lookup(
                pairs_df,
                lookup_df,
                [old],
                spread_by=comparison.key,
                table_rows=lookup_df.count(),
            )
            return pairs_df, comparison.normalized(name, F.col(new)) == right
        case DecimalRounding(places):
            tolerance = F.lit(Decimal(5).scaleb(-places - 1))
            return pairs_df, (F.round(right, places) == right) & (
                F.abs(left - right) <= tolerance
            )
        case TimestampTruncation(seconds):
            return pairs_df, floor_to_multiple(
                epoch_micros(left), seconds * SECOND
            ) == epoch_micros(right)
    raise TypeError(f"{conversion!r} is no conversion")
