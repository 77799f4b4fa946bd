"""Key statuses and the summary metrics derived from their counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.functions.columns import ratio

MATCHING = "matching"
DIFFERENT = "different"
LEFT_ONLY = "left_only"
RIGHT_ONLY = "right_only"
# A key that is duplicated on either side, so its rows cannot be matched one-to-one.
AMBIGUOUS = "ambiguous"
# A key that a change feed has deleted from both sides, or not yet inserted.
ABSENT = "absent"

EXCEPTIONS = (DIFFERENT, LEFT_ONLY, RIGHT_ONLY)
STATUSES = (MATCHING, *EXCEPTIONS)

# Overall states of a comparison.
MATCH = "MATCH"
DIFFERENCES_FOUND = "DIFFERENCES FOUND"


def classify(in_left: Column, in_right: Column, differs: Column) -> Column:
    """Derive a key's status from its presence and mismatch flags, treating null as false."""
    matched_status = F.when(differs, DIFFERENT).otherwise(MATCHING)
    return (
        F.when(in_left & in_right, matched_status)
        .when(in_left, LEFT_ONLY)
        .when(in_right, RIGHT_ONLY)
        .otherwise(ABSENT)
    )


def status_counts(status: Column) -> list[Column]:
    """Return one count aggregate per status, aliased to the status name."""
    return [F.count_if(status == name).alias(name) for name in STATUSES]


def total_key_count() -> Column:
    """Sum the status count columns to get the total number of keys."""
    return sum(map(F.col, EXCEPTIONS), F.col(MATCHING))


def match_rate(key_count: Column | None = None) -> Column:
    """Compute ``exact_match_rate`` from status counts. The rate is 1.0 if both tables are empty."""
    key_count = total_key_count() if key_count is None else key_count
    return ratio(F.col(MATCHING), key_count, if_empty=1.0).alias("exact_match_rate")


def summary_metrics(key_count: Column) -> list[Column]:
    """Build a comparison's summary metrics from its status counts and total key count."""
    matching, different, left_only, right_only = map(F.col, STATUSES)
    matched_keys = matching + different
    return [
        (matched_keys + left_only).alias("left_total"),
        (matched_keys + right_only).alias("right_total"),
        matched_keys.alias("matched_keys"),
        matching.alias("exact_matches"),
        different.alias("changed_rows"),
        left_only,
        right_only,
        match_rate(key_count),
        F.when(matching == key_count, MATCH)
        .otherwise(DIFFERENCES_FOUND)
        .alias("state"),
    ]
