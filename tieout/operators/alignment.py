"""Compare sources that need alignment: mismatched types, different column names or a third copy."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.frames import unpivot
from tieout.functions.columns import all_of, make_unique_name, named, make_struct
from tieout.functions.times import try_parse_date
from tieout.functions.values import canonicalize, values_differ
from tieout.operators.pairing import compare_despite_repeats
from tieout.plans.definition import ComparisonDefinition, Rules
from tieout.sources.staging import normalize_nulls


def compare_dates_with_text(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    column: str,
    date_formats: Sequence[str],
) -> DataFrame:
    """Return the row pairs that disagree on ``column``, a date on the left and text on the right.

    The text may use any of the ``date_formats``; an empty string is a null date. ``finding`` is
    unreadable, missing_left, missing_right or different. Duplicate keys are excluded. Without
    formats the text is not parsed, and the comparison rejects the column as a type mismatch.
    """
    raw_column = make_unique_name("as_written", [*key, column])
    key_columns = [named(name) for name in key]
    parsed_date = (
        try_parse_date(named(column), date_formats) if date_formats else named(column)
    )
    aligned_df = right.select(
        *key_columns, parsed_date.alias(column), named(column).alias(raw_column)
    )
    comparison = compare_despite_repeats(
        left.select(*key_columns, named(column)),
        aligned_df,
        ComparisonDefinition(primary_key=key),
    )
    left_date = comparison.left(column)
    right_date = comparison.right(column)
    raw_text = comparison.right(raw_column)
    parse_failed = right_date.isNull() & (raw_text != "")
    finding = (
        F.when(parse_failed, "unreadable")
        .when(left_date.isNull(), "missing_left")
        .when(right_date.isNull(), "missing_right")
        .otherwise("different")
    )
    return (
        comparison.paired()
        .filter(parse_failed | comparison.differs(column))
        .select(
            *comparison.key,
            left_date.alias("left_date"),
            raw_text.alias("right_text"),
            right_date.alias("right_date"),
            finding.alias("finding"),
        )
    )


def match_columns_by_content(
    left: DataFrame, right: DataFrame, key: Sequence[str], rules: Rules = Rules()
) -> DataFrame:
    """Match each left column to the right column of the same type that most often equals it.

    The join key must be unique and non-null. ``supporting_pairs`` counts the pairs with equal,
    non-null values. Ties go to the earlier right column, and a column with zero support has no
    match. All candidates are counted in one pass over a single join.
    """

    def prepare_side(df: DataFrame, side: str) -> tuple[DataFrame, dict]:
        value_fields = [field for field in df.schema if field.name not in key]
        fields_by_alias = {
            f"_tieout_{side}_{index}": field for index, field in enumerate(value_fields)
        }
        columns = [
            canonicalize(named(f.name), f.dataType, rules).alias(alias)
            for alias, f in fields_by_alias.items()
        ]
        return normalize_nulls(df).select(*map(named, key), *columns), fields_by_alias

    (left, left_fields), (right, right_fields) = prepare_side(
        left, "left"
    ), prepare_side(right, "right")
    no_match = make_struct(
        support=F.lit(0).cast("bigint"), rank=1, name=F.lit(None).cast("string")
    )
    matches = []
    for left_alias, left_field in left_fields.items():
        candidates = [
            make_struct(
                support=F.count_if(F.col(left_alias) == F.col(right_alias)),
                rank=-index,
                name=right_field.name,
            )
            for index, (right_alias, right_field) in enumerate(right_fields.items())
            if right_field.dataType.simpleString() == left_field.dataType.simpleString()
        ]
        best_match = F.array_max(F.array(no_match, *candidates))
        matches.append(
            make_struct(
                left_column=left_field.name,
                best=best_match,
                filled_pairs=F.count(left_alias),
            )
        )
    return (
        left.join(right, list(key))
        .agg(F.array(*matches).alias("matches"))
        .select(F.inline("matches"))
        .select(
            "left_column",
            F.col("best.name").alias("right_column"),
            F.col("best.support").alias("supporting_pairs"),
            "filled_pairs",
        )
    )


def compare_three_way(
    sources: Mapping[str, DataFrame],
    key: Sequence[str],
    columns: Sequence[str],
    rules: Rules = Rules(),
) -> DataFrame:
    """Return the cells on which three named sources do not all agree.

    ``odd_source`` names the source that differs from the other two, or is ``all`` if no two agree.
    The join key must be unique and non-null. Only keys present in all three sources are compared.
    """
    if len(sources) != 3:
        raise ValueError(f"a vote needs three copies, not {len(sources)}")
    key_columns = [named(name) for name in key]
    types = {
        name: next(iter(sources.values())).schema[name].dataType for name in columns
    }
    values = F.struct(
        *[
            canonicalize(named(n), data_type, rules).alias(n)
            for n, data_type in types.items()
        ]
    )
    source_dfs = [
        normalize_nulls(df).select(*key_columns, values.alias(f"_tieout_{index}"))
        for index, df in enumerate(sources.values())
    ]
    mismatches = []
    for name, data_type in types.items():
        a, b, c = (F.col(f"_tieout_{index}")[name] for index in range(3))
        other_pairs = ((b, c), (a, c), (a, b))
        others_agree = [
            ~values_differ(*pair, data_type, rules.for_numbers_only())
            for pair in other_pairs
        ]
        outlier = F.coalesce(*map(F.when, others_agree, sources), F.lit("all"))
        mismatches.append(
            F.when(
                ~all_of(others_agree), make_struct(column_name=name, odd_source=outlier)
            )
        )
    joined_df = reduce(lambda acc, df: acc.join(df, list(key)), source_dfs)
    return unpivot(joined_df, mismatches, keep=key_columns)
