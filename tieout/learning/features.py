"""Discretize numeric, date and timestamp columns into a few integer levels for count-based models.

Bin boundaries are fitted from exact counts rather than samples, so the model is deterministic
regardless of row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, NumericType

from tieout.frames import unpivot
from tieout.functions.columns import count_true, named, make_struct
from tieout.functions.values import TIMESTAMP_TYPES

CATEGORY, SIZE, DATE = "category", "size", "date"
# Decimal places used by an amount or by a timestamp's seconds. Replication often truncates both.
DECIMALS = "decimals"
SECOND_DECIMALS = "decimals in the seconds"
# The number of decimal places is capped at this value.
MAX_DECIMALS = 6
NULL_LEVEL = 0
_EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class Feature:
    """A feature derived from a column: its ``category``, ``size``, ``decimals`` or ``date``.

    Categorical features keep all their values, regardless of cardinality. Other kinds are binned
    into levels: level 0 is null, and ``steps`` holds the lower bounds of levels 2 and up.
    """

    column: str
    kind: str
    steps: list = field(default_factory=list)

    @property
    def level_count(self) -> int:
        return len(self.steps) + 2

    def measure(self) -> Column:
        """Return the raw feature value: a string if categorical, otherwise a finite number."""
        value = named(self.column)
        if self.kind == CATEGORY:
            return value.cast("string")
        if self.kind == DATE:
            return F.unix_date(value.cast("date")).cast("double")
        if self.kind in (DECIMALS, SECOND_DECIMALS):
            number = (
                value if self.kind == DECIMALS else F.date_part(F.lit("SECOND"), value)
            )
            loses_precision = (
                F.round(number, scale) != number for scale in range(MAX_DECIMALS)
            )
            return count_true(loses_precision).cast("double")
        number = value.cast("double")
        return F.when(F.abs(number) < inf, number + 0.0)

    def describe(self, first_level: int, last_level: int) -> str:
        """Format an inclusive range of levels as a human-readable condition."""
        label = self.column
        if self.kind in (DECIMALS, SECOND_DECIMALS):
            label = f"{self.kind} of {self.column}"
        if first_level == NULL_LEVEL:
            return f"{self.column} is null"
        bounds = (
            [f"{label} >= {self._shown(first_level - 2)}"] if first_level > 1 else []
        )
        bounds += (
            [f"{label} < {self._shown(last_level - 1)}"]
            if last_level <= len(self.steps)
            else []
        )
        return " and ".join(bounds) or f"{self.column} is not null"

    def _shown(self, split_index: int) -> str:
        value = self.steps[split_index]
        return str(_EPOCH + timedelta(value)) if self.kind == DATE else f"{value:g}"


def fit_features(
    df: DataFrame,
    columns: Sequence[str],
    steps: int = 30,
    date_steps: int = 30,
    categories: Collection[str] = (),
) -> list[Feature]:
    """Fit features for ``columns`` in one pass, each with about ``steps`` equal-frequency bins.

    String columns and the columns listed in ``categories`` are treated as categorical.
    """
    features = [
        Feature(name, kind)
        for name in columns
        for kind in (
            (CATEGORY,)
            if name in categories
            else _feature_kinds(df.schema[name].dataType)
        )
    ]
    # Quantize values to whole days or two significant digits to bound the rows collected.
    value_structs = [
        make_struct(
            place=index,
            number=(
                _floor_to_two_significant_digits(F.col(name))
                if feature.kind == SIZE
                else F.col(name)
            ),
        )
        for index, (name, feature) in enumerate(
            zip(level_column_names(features), features)
        )
        if feature.kind != CATEGORY
    ]
    if not value_structs:
        return features
    counts_df = (
        unpivot(_with_feature_values(df, features), value_structs)
        .dropna()
        .groupBy("place", "number")
        .count()
    )
    counts = sorted(counts_df.collect())
    fitted = []
    for index, feature in enumerate(features):
        histogram = [
            (number, count)
            for feature_index, number, count in counts
            if feature_index == index
        ]
        splits = _quantile_splits(
            histogram, date_steps if feature.kind == DATE else steps
        )
        fitted.append(replace(feature, steps=splits))
    return fitted


def with_feature_levels(df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Add the columns named by ``level_column_names``. Categorical values are kept as strings."""
    levels, splits = {}, {}
    for name, feature in zip(level_column_names(features), features):
        if feature.kind != CATEGORY:
            bucket = F.lit(0)
            if feature.steps:
                bucket, splits[name] = F.col(f"{name}_bucket"), [
                    -inf,
                    *feature.steps,
                    inf,
                ]
            levels[name] = (
                F.when(F.isnull(name), NULL_LEVEL).otherwise(bucket + 1).cast("int")
            )
    features_df = _with_feature_values(df, features)
    bucket_columns = [f"{name}_bucket" for name in splits]
    if splits:
        bucketizer = Bucketizer(
            splitsArray=[*splits.values()],
            inputCols=[*splits],
            outputCols=bucket_columns,
        )
        features_df = bucketizer.transform(features_df)
    return features_df.withColumns(levels).drop(*bucket_columns)


def level_column_names(features: Sequence[Feature]) -> list[str]:
    """Return the names of the helper columns that hold the feature levels, in feature order."""
    return [f"_tieout_level_{index}" for index in range(len(features))]


def _with_feature_values(df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    return df.withColumns(
        {
            name: feature.measure()
            for name, feature in zip(level_column_names(features), features)
        }
    )


def _feature_kinds(data_type: DataType) -> tuple[str, ...]:
    if isinstance(data_type, DecimalType) and data_type.scale:
        return SIZE, DECIMALS
    if isinstance(data_type, NumericType):
        return (SIZE,)
    if isinstance(data_type, TIMESTAMP_TYPES):
        return DATE, SECOND_DECIMALS
    return (DATE,) if isinstance(data_type, DateType) else (CATEGORY,)


def _floor_to_two_significant_digits(number: Column) -> Column:
    unit = F.pow(F.lit(10.0), F.floor(F.log10(F.abs(number))) - 1)
    return F.coalesce(F.floor(F.try_divide(number, unit)) * unit, number)


def _quantile_splits(
    histogram: list[tuple[float, int]], max_splits: int
) -> list[float]:
    """Return equal-frequency splits for a sorted histogram, or one bin per value if they all fit."""
    if len(histogram) <= max_splits + 1:
        return [value for value, _ in histogram[1:]]
    target_bin_size = sum(count for _, count in histogram) / max_splits
    splits, bin_size = [], 0
    for value, count in histogram:
        if bin_size >= target_bin_size:
            splits.append(value)
            bin_size = 0
        bin_size += count
    return splits
