"""Helpers for naming and combining columns."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its literal ``name``, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def make_unique_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``candidate`` until it matches no existing name, ignoring case."""
    used_names = {name.lower() for name in existing_names}
    while candidate.lower() in used_names:
        candidate += "_"
    return candidate


def make_struct(**fields: object) -> Column:
    """Build a struct with the given field names; values that are not columns become literals."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; return false if there are none."""
    return _tree_reduce(operator.or_, list(conditions) or [F.lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; return true if there are none."""
    return _tree_reduce(operator.and_, list(conditions) or [F.lit(True)])


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true."""
    return _tree_reduce(
        operator.add, [flag.cast("int") for flag in conditions] or [F.lit(0)]
    )


def ratio(
    numerator: Column, denominator: Column, if_empty: float | None = None
) -> Column:
    """Return ``numerator / denominator``, or ``if_empty`` if the denominator is zero or null."""
    return F.when(denominator != 0, numerator / denominator).otherwise(
        F.lit(if_empty).cast("double")
    )


def get_bitmap_position(number: Column) -> tuple[Column, Column]:
    """Return the word index and bit mask of an integer in a bitmap of 64-bit words."""
    number = number.cast("bigint")
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), number.bitwiseAND(63).cast("int")
    )
    return F.shiftright(number, 6), mask


def _tree_reduce(
    combine: Callable[[Column, Column], Column], terms: list[Column]
) -> Column:
    """Reduce as a balanced tree, since chaining a thousand columns would overflow Spark's stack."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return combine(
        _tree_reduce(combine, terms[:middle]), _tree_reduce(combine, terms[middle:])
    )
