"""Date and ``timestamp_ntz`` arithmetic that is independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert a ``timestamp_ntz`` through the
session time zone, which shifts times that fall in a daylight-saving gap. These functions do not.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR

ISO_DATE = "yyyy-MM-dd"
_DATE_PARTS = ("yyyy", "MM", "dd")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since 1970-01-01 00:00."""
    seconds = (timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(20,6)"
    )
    return (seconds * SECOND).cast("bigint")


def floor_to_multiple(number: Column, step: int | Column) -> Column:
    """Round ``number`` down to a multiple of ``step``, toward negative infinity."""
    return number - F.pmod(number, F.lit(step))


def start_of_hour(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    seconds, fraction = (
        F.split_part(timestamp.cast("string"), F.lit("."), F.lit(part))
        for part in (1, 2)
    )
    return F.concat(seconds, F.lit("."), F.rpad(fraction, 6, "0"))


def try_parse_date(text: Column, formats: Sequence[str] = (ISO_DATE,)) -> Column:
    """Parse ``text`` as a date in one of ``formats``. Invalid text yields null, never an error.

    A format must contain ``yyyy``, ``MM`` and ``dd`` once each, with any punctuation between them.
    Fields must be zero-padded ASCII digits, and the year must be from 0001 to 9999.
    """
    return F.coalesce(*[_parse_date_with_format(text, fmt) for fmt in formats])


def _parse_date_with_format(text: Column, fmt: str) -> Column:
    if any(fmt.count(part) != 1 for part in _DATE_PARTS):
        raise ValueError(f"date layout {fmt!r} must hold yyyy, MM and dd once each")
    pattern = re.escape(fmt)
    for part in _DATE_PARTS:
        pattern = pattern.replace(part, f"[0-9]{{{len(part)}}}")
    year, month, day = (
        F.substring(text, fmt.index(p) + 1, len(p)) for p in _DATE_PARTS
    )
    matches_format = text.rlike(rf"\A{pattern}\z") & (year != "0000")
    return F.when(matches_format, F.concat_ws("-", year, month, day).try_cast("date"))
