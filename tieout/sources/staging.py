"""Normalize and stage source data for comparison."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from tieout.frames import union_all
from tieout.functions.columns import named
from tieout.functions.text import null_if_empty
from tieout.functions.values import (
    FLOATING_TYPES,
    find_lossless_common_type,
    null_if_nan,
)
from tieout.storage.exports import export
from tieout.storage.files import AnyPath


def normalize_nulls(
    df: DataFrame, *, nan: bool = True, empty_text: bool = False
) -> DataFrame:
    """Replace NaN, and optionally empty strings, with null.

    Use ``empty_text`` when comparing against a database that treats empty strings as null. Values
    nested in arrays and structs are left unchanged.
    """
    replacements = {}
    for field in df.schema:
        if nan and isinstance(field.dataType, FLOATING_TYPES):
            replacements[field.name] = null_if_nan(named(field.name))
        elif empty_text and isinstance(field.dataType, StringType):
            replacements[field.name] = null_if_empty(named(field.name))
    return df.withColumns(replacements) if replacements else df


def union_by_position(batches: Iterable[DataFrame]) -> DataFrame:
    """Union batches by column position. The first batch defines the schema, even if it is empty."""
    batches = list(batches)
    if not batches:
        raise ValueError(
            "a source needs at least one batch, which may be empty, for its columns"
        )
    schema = batches[0].schema.toNullable()
    for number, batch in enumerate(batches, 1):
        if len(batch.columns) != len(schema):
            raise ValueError(
                f"batch {number} has {len(batch.columns)} columns, not {len(schema)}"
            )
    casts = [named(field.name).cast(field.dataType) for field in schema]
    return union_all([batch.toDF(*schema.names).select(casts) for batch in batches])


def stage_batches(batches: Iterable[DataFrame], folder: AnyPath) -> DataFrame:
    """Union a source's batches, replace NaN with null, and overwrite ``folder/staged``."""
    return export(normalize_nulls(union_by_position(batches)), folder, "staged")


def widen_types(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cast shared columns with mismatched types to a common type where the cast is lossless.

    This covers integers and decimals of different sizes, float vs. double, and date vs. timestamp
    without time zone. Other type mismatches are left unchanged and are rejected by the comparison.
    """
    right_types = {field.name: field.dataType for field in right.schema}
    casts = {}
    for field in left.schema:
        right_type = right_types.get(field.name, field.dataType)
        if right_type != field.dataType and (
            common_type := find_lossless_common_type(field.dataType, right_type)
        ):
            casts[field.name] = named(field.name).cast(common_type)
    return left.withColumns(casts), right.withColumns(casts)
