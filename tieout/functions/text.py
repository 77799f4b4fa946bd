"""Unicode-aware text normalization for cases that Spark's ``trim`` and ``lower`` do not cover."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode space separators (general category Zs). Excludes tabs and line breaks.
SPACE_SEPARATORS = "".join(
    map(chr, (0x0020, 0x00A0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000))
)


def strip_spaces(text: Column) -> Column:
    """Remove leading and trailing space separators."""
    # ASCII fast path: trimming a set of characters is several times slower than trimming spaces.
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.trim(text)).otherwise(
        F.btrim(text, F.lit(SPACE_SEPARATORS))
    )


def fold_case(text: Column) -> Column:
    """Lowercase each character independently, using Unicode's simple case mapping.

    Spark's ``lower`` uses the full mapping, which differs for two letters: it turns the dotted
    capital I into two characters, and a capital sigma at the end of a word into final sigma.
    """
    text = F.replace(
        text, F.lit("\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"), F.lit("i")
    )
    return F.lower(F.replace(text, F.lit("Σ"), F.lit("σ")))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null, leaving whitespace-only strings unchanged."""
    return F.nullif(text, F.lit(""))


def normalize_for_matching(text: Column) -> Column:
    """Trim and case-fold text for use as a match key; return null if the result is empty."""
    return null_if_empty(fold_case(strip_spaces(text)))


def is_padded(text: Column) -> Column:
    """Check whether the text begins or ends with a space separator."""
    return F.octet_length(strip_spaces(text)) < F.octet_length(text)


def remove_whitespace(text: Column) -> Column:
    """Remove every space separator, tab, carriage return and line feed."""
    return F.regexp_replace(text, r"[\p{Zs}\t\r\n]+", "")


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the common prefix length in code points, or null if either string is null.

    Uses binary search over the length, so a long value costs a few prefix comparisons instead of
    one row or array element per character.
    """
    min_length = F.least(F.length(left), F.length(right))
    bits = F.sequence(F.length(F.bin(min_length)) - 1, F.lit(0), F.lit(-1))

    def extend_prefix(acc: Column, bit: Column) -> Column:
        candidate = acc + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            F.left(left, candidate) == F.left(right, candidate), candidate
        ).otherwise(acc)

    length = F.least(F.aggregate(bits, F.lit(0), extend_prefix), min_length)
    return F.when(left.isNotNull() & right.isNotNull(), length)
