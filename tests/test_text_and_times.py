import os
import sys
import unicodedata
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import make_df
from tieout.functions.text import SPACE_SEPARATORS, common_prefix_length, fold_case
from tieout.functions.times import epoch_micros, try_parse_date, start_of_hour

CHARACTERS = [chr(code_point) for code_point in range(sys.maxunicode + 1)]


def test_space_separators_match_unicode_zs_category():
    assert list(SPACE_SEPARATORS) == [
        c for c in CHARACTERS if unicodedata.category(c) == "Zs"
    ]


def test_fold_case_maps_each_letter_independently_to_one_character(spark):
    cased_chars = [c for c in CHARACTERS if c.lower() != c or c.upper() != c]
    cases = [(f"a{letter}", f"a{letter.lower()[0]}") for letter in cased_chars]
    words_df = make_df(spark, "word string, folded string", *cases)
    assert words_df.filter(fold_case(F.col("word")) != F.col("folded")).collect() == []


def test_common_prefix_length_counts_code_points_without_truncation(spark):
    long_text = "\N{GRINNING FACE}" * 70_000
    texts = [
        "",
        "a",
        "ab",
        "abc",
        "abd",
        "b",
        "é",
        "è",
        long_text,
        long_text + "x",
        long_text[:-1] + "y",
    ]
    cases = [(a, b, len(os.path.commonprefix([a, b]))) for a in texts for b in texts]
    pairs_df = make_df(
        spark,
        "a string, b string, n int",
        *cases,
        ("a", None, None),
        (None, None, None),
    )
    prefix_length = common_prefix_length(F.col("a"), F.col("b"))
    assert pairs_df.filter(~prefix_length.eqNullSafe(F.col("n"))).count() == 0


def test_date_parsing_is_strict(spark):
    valid_dates = {"2024-02-29": date(2024, 2, 29), "01.02.0001": date(1, 2, 1)}
    valid_dates |= {"15821010": date(1582, 10, 10)}
    invalid_dates = [
        "",
        "2023-02-29",
        "2024-2-29",
        "2024-02-29\n",
        "0000-01-01",
        "01x02x2024",
        None,
    ]
    input_df = make_df(
        spark, "text string", *[(text,) for text in [*valid_dates, *invalid_dates]]
    )
    parsed_df = input_df.select(
        "text", try_parse_date(F.col("text"), ["yyyy-MM-dd", "dd.MM.yyyy", "yyyyMMdd"])
    )
    assert dict(parsed_df.collect()) == valid_dates | dict.fromkeys(invalid_dates)


def test_date_format_requires_year_month_and_day(spark):
    with pytest.raises(ValueError, match="yyyy-MM"):
        try_parse_date(F.lit(""), ["yyyy-MM"])


def test_timestamp_ntz_is_unaffected_by_daylight_saving(spark):
    dst_gap_df = make_df(
        spark, "t timestamp_ntz", (datetime(2025, 3, 30, 2, 30, 0, 5),)
    )
    actual = dst_gap_df.select(
        epoch_micros(F.col("t")), start_of_hour(F.col("t"))
    ).first()
    assert tuple(actual) == (1743301800000005, datetime(2025, 3, 30, 2))
