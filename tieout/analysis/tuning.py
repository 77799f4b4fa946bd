"""What-if analysis of alternative comparison rules and column exclusions, using one join each."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.columns import ratio, make_struct
from tieout.functions.values import values_differ
from tieout.operators.comparison import Comparison
from tieout.operators.status import DIFFERENT, MATCHING
from tieout.storage.scratch import materialize


def count_differences_by_text_rule(
    comparison: Comparison, columns: Sequence[str]
) -> DataFrame:
    """Count differences per text column for all four trim and case-sensitivity combinations."""
    counts = []
    for name, trim, case_sensitive in product(columns, (True, False), (True, False)):
        overrides = {"trim_strings": trim, "case_sensitive": case_sensitive}
        count = _count_differences_with_setting(comparison, name, **overrides)
        counts.append(
            make_struct(column_name=name, **overrides, difference_count=count)
        )
    return _aggregate_to_rows(comparison.paired(), counts)


def count_differences_by_tolerance(
    comparison: Comparison, columns: Sequence[str], tolerances: Sequence[float | None]
) -> DataFrame:
    """Count differences per numeric column at each tolerance. None means no tolerance."""
    counts = (
        make_struct(
            column_name=name,
            tolerance_label="none" if tolerance is None else str(tolerance),
            difference_count=_count_differences_with_setting(
                comparison, name, numeric_tolerance=tolerance
            ),
        )
        for name, tolerance in product(columns, tolerances)
    )
    return _aggregate_to_rows(comparison.paired(), counts)


def compute_exclusion_impact(comparison: Comparison) -> DataFrame:
    """Return each compared column's difference count, the number of pairs that differ only in
    that column (``sole_count``), and the match rate if it were excluded."""
    key_count = F.count("*")
    match_count = F.count_if(comparison.status == MATCHING)
    impacts = []
    for name in comparison.layout.compared:
        sole_count = F.count_if(comparison.differs(name) & F.col("alone"))
        impacts.append(
            make_struct(
                column_name=name,
                difference_count=F.count_if(comparison.differs(name)),
                sole_count=sole_count,
                rate_if_excluded=ratio(
                    match_count + sole_count, key_count, if_empty=1.0
                ),
            )
        )
    pairs = comparison.pairs.withColumn("alone", comparison.changed_count() == 1)
    return _aggregate_to_rows(pairs, impacts)


def find_difference_patterns(
    comparison: Comparison, example_col: str = "example_key"
) -> DataFrame:
    """Return each set of columns that differ together, with its pair count, its ``share`` of all
    differing pairs, and its minimum key as an example in ``example_col``."""
    key = comparison.key
    patterns = materialize(
        comparison.paired()
        .groupBy(comparison.changed_names().alias("pattern"))
        .agg(
            F.count_if(comparison.status == DIFFERENT).alias("pair_count"),
            F.min(key[0] if len(key) == 1 else F.struct(*key)).alias(example_col),
        )
        .filter(F.col("pair_count") > 0)
    )
    share = F.col("pair_count") / patterns.select(F.sum("pair_count")).scalar()
    return patterns.select("pattern", "pair_count", share.alias("share"), example_col)


def _count_differences_with_setting(
    comparison: Comparison, name: str, **overrides: object
) -> Column:
    rules = replace(comparison.definition.rules, **overrides)
    left = comparison.left(name)
    right = comparison.right(name)
    return F.count_if(
        values_differ(left, right, comparison.layout[name].data_type, rules)
    )


def _aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Evaluate structs of aggregates in one global aggregation and return one row per struct."""
    return df.agg(F.array(*agg_structs).alias("records")).select(F.inline("records"))
