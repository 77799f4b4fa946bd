"""Suggest text rules, a numeric tolerance and column exclusions from a comparison's differences."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, replace
from math import inf
from statistics import median_low
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StringType

from tieout.frames import create_local_df, unpivot
from tieout.functions.columns import make_struct
from tieout.functions.values import EXACT_MATCH_RULES, values_differ
from tieout.operators.comparison import Comparison
from tieout.plans.definition import ComparisonDefinition, Rules

# Suggest a text rule if it helps resolve at least this fraction of the text differences.
TEXT_SHARE = 0.05
# A numeric difference this many orders of magnitude below the column median counts as rounding.
ROUNDING_DECADES = 4
# Masking one real error costs as much as leaving this many rounding differences.
FAULT_WEIGHT = 10
# Suggest excluding a column that still differs in this fraction of pairs, and this many times as
# often as the median column. Such a column is rewritten during the copy and obscures real errors.
REWRITTEN_SHARE = 0.25
REWRITTEN_FACTOR = 5

# Kinds of difference.
_PADDING = "padding"
_CASE = "case"
_PADDING_AND_CASE = "padding and case"
_TEXT, _GAP, _OTHER = "text", "gap", "other"
# Profiled alongside the differences: the magnitude of each number, and the number of row pairs.
_SIZE, _PAIR = "size", "pair"
_CELL_SCHEMA = (
    "struct<column: string, kind: string, number: double, left: string, right: string>"
)


class Suggestion(NamedTuple):
    """A suggested value for a registry setting, with counts of the differences removed and kept."""

    setting: str
    suggested_value: str
    differences_removed: int
    differences_kept: int
    reason: str


class _CellCount(NamedTuple):
    """Cell count per column and kind. Numeric differences and values are binned by power of ten."""

    column: str | None
    kind: str
    decade: int | None
    cells: int


@dataclass(frozen=True)
class RuleRecommendations:
    """The recommended ``definition``, with one suggestion per setting describing its effect."""

    definition: ComparisonDefinition
    suggestions: list[Suggestion]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per suggestion."""
        schema = """setting string, suggested_value string, differences_removed bigint,
            differences_kept bigint, reason string"""
        return create_local_df(spark, self.suggestions, schema)


def suggest_rules(comparison: Comparison) -> RuleRecommendations:
    """Suggest rules that separate noise from real errors in the compared columns, ignoring current rules.

    All suggestions are derived from a single pass that counts differing cells by column and kind.
    """
    layout = comparison.layout
    profile = _profile_cells(comparison)
    differences = [entry for entry in profile if entry.kind not in (_SIZE, _PAIR)]
    text_differences = [
        d for d in differences if isinstance(layout[d.column].data_type, StringType)
    ]
    trim, ignore_case, text_suggestions = _suggest_text_rules(text_differences)
    exponent, tolerance_suggestion = _suggest_tolerance(profile)
    ignored_by_kind = {
        _PADDING: trim,
        _CASE: ignore_case,
        _PADDING_AND_CASE: trim and ignore_case,
    }

    remaining_counts = Counter(dict.fromkeys(layout.compared, 0))
    for entry in differences:
        within_tolerance = (
            entry.kind == _GAP and exponent is not None and entry.decade <= exponent
        )
        if not within_tolerance and not ignored_by_kind.get(entry.kind):
            remaining_counts[entry.column] += entry.cells
    exclusions = _suggest_exclusions(remaining_counts, _count_cells(profile, _PAIR))

    definition = replace(
        comparison.definition,
        rules=Rules(
            trim, not ignore_case, None if exponent is None else float(f"1e{exponent}")
        ),
        exclude_columns=(
            *comparison.definition.exclude_columns,
            *(exclusion.suggested_value for exclusion in exclusions),
        ),
    )
    return RuleRecommendations(
        definition, [*text_suggestions, tolerance_suggestion, *exclusions]
    )


def _profile_cells(comparison: Comparison) -> list[_CellCount]:
    """Count cells by column, kind and power of ten. The result is bounded regardless of table size."""
    cell_structs = [_cell_struct(None, _PAIR)]
    for name in comparison.layout.compared:
        left, right = comparison.left(name), comparison.right(name)
        data_type = comparison.layout[name].data_type
        diff_struct = _cell_struct(name, _OTHER)
        if isinstance(data_type, StringType):
            diff_struct = _cell_struct(name, _TEXT, left=left, right=right)
        elif isinstance(data_type, FractionalType) and getattr(data_type, "scale", 1):
            abs_diff, magnitude = (
                F.abs(n).cast("double") for n in (F.try_subtract(left, right), left)
            )
            diff_struct = _cell_struct(name, _GAP, number=abs_diff)
            cell_structs.append(
                F.when(
                    (magnitude > 0) & (magnitude < inf),
                    _cell_struct(name, _SIZE, number=magnitude),
                )
            )
        cell_structs.append(
            F.when(
                values_differ(left, right, data_type, EXACT_MATCH_RULES), diff_struct
            )
        )

    kind, number = F.col("kind"), F.col("number")
    exponent = F.when((number > 0) & (number < inf), F.ceil(F.log10(number)))
    refined_kind = (
        F.when(kind == _TEXT, _classify_text_difference(F.col("left"), F.col("right")))
        .when((kind == _GAP) & exponent.isNull(), _OTHER)
        .otherwise(kind)
    )
    counts_df = (
        unpivot(comparison.paired(), cell_structs)
        .groupBy("column", refined_kind, exponent)
        .count()
    )
    return [_CellCount(*row) for row in counts_df.collect()]


def _cell_struct(column: str | None, kind: str, **values: Column) -> Column:
    fields = {name: values.get(name) for name in ("number", "left", "right")}
    return make_struct(column=column, kind=kind, **fields).cast(_CELL_SCHEMA)


def _classify_text_difference(left: Column, right: Column) -> Column:
    """Classify two unequal strings by the minimal normalization that makes them match."""

    def matches_under(rules: Rules) -> Column:
        return ~values_differ(left, right, StringType(), rules)

    return (
        F.when(matches_under(Rules(trim_strings=True, case_sensitive=True)), _PADDING)
        .when(matches_under(Rules(trim_strings=False, case_sensitive=False)), _CASE)
        .when(
            matches_under(Rules(trim_strings=True, case_sensitive=False)),
            _PADDING_AND_CASE,
        )
        .otherwise(_OTHER)
    )


def _count_cells(profile: Iterable[_CellCount], *kinds: str) -> int:
    return sum(entry.cells for entry in profile if not kinds or entry.kind in kinds)


def _suggest_text_rules(
    differences: list[_CellCount],
) -> tuple[bool, bool, list[Suggestion]]:
    total = _count_cells(differences)
    padding_count, case_count, both_count = (
        _count_cells(differences, k) for k in (_PADDING, _CASE, _PADDING_AND_CASE)
    )
    trim, ignore_case = (
        count + both_count >= max(1, TEXT_SHARE * total)
        for count in (padding_count, case_count)
    )
    removed_by_trim = padding_count * trim
    removed_by_case = (case_count + both_count * trim) * ignore_case
    suggestions = [
        Suggestion(
            "rules.trim_strings",
            str(trim).lower(),
            removed_by_trim,
            total - removed_by_trim,
            f"outer spaces explain {padding_count:,} of {total:,} text differences",
        ),
        Suggestion(
            "rules.case_sensitive",
            str(not ignore_case).lower(),
            removed_by_case,
            total - removed_by_trim - removed_by_case,
            f"letter case explains {case_count + both_count:,} of {total:,} text differences",
        ),
    ]
    return trim, ignore_case, suggestions


def _suggest_tolerance(profile: list[_CellCount]) -> tuple[int | None, Suggestion]:
    """Find the power of ten that best separates rounding from real errors across all columns."""
    numeric_diffs = [entry for entry in profile if entry.kind == _GAP]

    def is_rounding(diff: _CellCount) -> bool:
        magnitudes = [
            entry
            for entry in profile
            if entry.kind == _SIZE and entry.column == diff.column
        ]
        much_larger = [
            entry
            for entry in magnitudes
            if entry.decade >= diff.decade + ROUNDING_DECADES
        ]
        return 2 * _count_cells(much_larger) > _count_cells(magnitudes)

    rounding_diffs = list(filter(is_rounding, numeric_diffs))

    def count_masked(exponent: int | None) -> tuple[int, int]:
        """Count the rounding differences and real errors masked by a tolerance of ``10**exponent``."""
        rounding_count, total = (
            _count_cells(
                entry
                for entry in diffs
                if exponent is not None and entry.decade <= exponent
            )
            for diffs in (rounding_diffs, numeric_diffs)
        )
        return rounding_count, total - rounding_count

    # A tolerance of 1 or more would also mask errors in integer values, such as IDs.
    exponents = [
        None,
        *sorted({entry.decade for entry in rounding_diffs if entry.decade < 0}),
    ]
    best_exponent = max(
        exponents,
        key=lambda exponent: count_masked(exponent)[0]
        - FAULT_WEIGHT * count_masked(exponent)[1],
    )
    rounding_count, error_count = count_masked(best_exponent)
    return best_exponent, Suggestion(
        "rules.numeric_tolerance",
        (
            "none"
            if best_exponent is None
            else f"{10.0**best_exponent:.{-best_exponent}f}"
        ),
        rounding_count + error_count,
        _count_cells(numeric_diffs) - rounding_count - error_count,
        f"covers {rounding_count:,} of {_count_cells(rounding_diffs):,} gaps that look like rounding, "
        f"and {error_count:,} of {_count_cells(numeric_diffs) - _count_cells(rounding_diffs):,} that do not",
    )


def _suggest_exclusions(remaining_counts: Counter, pair_count: int) -> list[Suggestion]:
    suggestions = []
    differences_kept = remaining_counts.total()
    for column, count in remaining_counts.most_common():
        median_count = median_low(remaining_counts.values())
        if count >= max(
            1, REWRITTEN_SHARE * pair_count, REWRITTEN_FACTOR * median_count
        ):
            differences_kept -= count
            reason = f"differs in {count / pair_count:.1%} of pairs; {median_count / pair_count:.1%} is typical"
            suggestions.append(
                Suggestion("exclude_columns", column, count, differences_kept, reason)
            )
    return suggestions
