"""Parse and stage delimited text extracts delivered in numbered chunks."""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from tieout.functions.columns import named
from tieout.functions.text import null_if_empty
from tieout.functions.times import try_parse_date
from tieout.session import run_concurrently
from tieout.storage.exports import export
from tieout.storage.files import AnyPath
from tieout.storage.scratch import TemporaryTable

CHUNK_SCHEMA = (
    "chunk_id bigint, record_no bigint, record_text string, spooled_at timestamp_ntz"
)
LINE_KEY = ["chunk_id", "record_no"]
HEADER_LINE = 0

# Maximum number of digits guaranteed not to overflow each integer type.
_SAFE_DIGITS = {IntegerType: 9, LongType: 18}


@dataclass(frozen=True)
class RecordFormat:
    """Delimited record layout with positional fields given as DDL. No quoting or trimming applies.

    Empty fields parse as null, which is invalid for ``required`` fields. Integers must be unsigned
    ASCII digits, decimals may have a minus sign and must fit their type, and dates use yyyy-MM-dd.
    """

    fields: str
    required: tuple[str, ...] = ()
    separator: str = "|"

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.fields)

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Parse ``record_text`` and add the typed columns and a ``reject_reason``.

        The reason is ``field_count``, the name of the first invalid field, or null for a valid
        record. Malformed input never fails the job. Also supports streaming DataFrames.
        """
        schema = self.schema
        parts = F.col("_tieout_parts")
        reason = F.when(~F.size(parts).eqNullSafe(len(schema)), "field_count")
        parsed_cols = {}
        for position, field in enumerate(schema):
            text = null_if_empty(F.get(parts, position))
            parsed_cols[field.name] = _parse_field(text, field.dataType)
            expects_value = text.isNotNull() | F.lit(field.name in self.required)
            reason = reason.when(expects_value & named(field.name).isNull(), field.name)
        # Limit the split: one extra part is enough to detect too many fields.
        split_expr = F.split("record_text", re.escape(self.separator), len(schema) + 1)
        # Wrap the split in explode() so it runs once per line. Otherwise, predicate pushdown
        # would inline it at every field reference in a downstream filter.
        return (
            lines_df.withColumn("_tieout_parts", F.explode(F.array(split_expr)))
            .withColumns(parsed_cols)
            .withColumn("reject_reason", reason)
            .drop("_tieout_parts")
        )

    def accepted(self, parsed_df: DataFrame) -> DataFrame:
        """Return the valid records as typed columns, with their source line keys."""
        valid_df = parsed_df.filter(is_record() & F.isnull("reject_reason"))
        return valid_df.select(*LINE_KEY, *map(named, self.schema.names))

    def rejected(self, parsed_df: DataFrame) -> DataFrame:
        """Return the invalid records as raw text, with their rejection reasons."""
        invalid_df = parsed_df.filter(is_record() & F.isnotnull("reject_reason"))
        return invalid_df.select(*LINE_KEY, "record_text", "reject_reason")


class StagedExtract(NamedTuple):
    """A staged extract: typed valid records and the raw text of rejected records."""

    records: DataFrame
    rejects: DataFrame


def is_record() -> Column:
    """Return a predicate that excludes header lines. Column names in headers are ignored."""
    return F.col("record_no") != HEADER_LINE


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines from a directory of Parquet chunk files."""
    return spark.read.schema(CHUNK_SCHEMA).parquet(path)


def deduplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Deduplicate lines on ``LINE_KEY``, since chunks may be redelivered."""
    return lines_df.select(*LINE_KEY, "record_text").dropDuplicates(LINE_KEY)


def stage_extract(
    lines_df: DataFrame, record_format: RecordFormat, output_dir: AnyPath
) -> StagedExtract:
    """Write valid records to ``output_dir/staged`` and rejects to ``output_dir/quarantine``,
    overwriting both tables."""
    with TemporaryTable(record_format.parse(deduplicate_lines(lines_df))) as parsed_df:
        staged_df, quarantine_df = run_concurrently(
            lines_df.sparkSession,
            lambda: export(record_format.accepted(parsed_df), output_dir, "staged"),
            lambda: export(record_format.rejected(parsed_df), output_dir, "quarantine"),
        )
    return StagedExtract(staged_df, quarantine_df)


def _parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field strictly, returning null if malformed. Spark's casts alone are too lenient."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DateType):
        return try_parse_date(text)
    if isinstance(data_type, DecimalType):
        fraction = rf"(\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        pattern = (
            rf"-?[0-9]{{1,{max(data_type.precision - data_type.scale, 1)}}}{fraction}"
        )
    elif type(data_type) in _SAFE_DIGITS:
        pattern = rf"[0-9]{{1,{_SAFE_DIGITS[type(data_type)]}}}"
    else:
        raise ValueError(
            f"an extract cannot hold fields of type {data_type.simpleString()}"
        )
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
