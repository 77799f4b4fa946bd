"""Jobs that run before a comparison: registry checks, key discovery, schema checks and staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.frames import union_all
from tieout.jobs.backoffice import (
    CONNECTIONS,
    CRM,
    EXTRACT_FORMAT,
    LEDGER_DEFINITION,
    LINES,
    BackOffice,
    resolve_output_dir,
)
from tieout.plans.layout import Layout
from tieout.reports.figures import header_fields
from tieout.sources.extract import read_chunks, stage_extract
from tieout.sources.staging import normalize_nulls
from tieout.storage.exports import export


def registry_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid registry entries as typed rows, with defaults applied.

    Each row has a comparison's sources as configured, key, exclusions, rules and evidence limit.
    Invalid entries are reported by ``registry_validation``.
    """
    return BackOffice(spark, data_dir).registry().definitions()


def registry_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all registry validation errors by entry and field.

    One row per ``comparison_name`` and ``field_path``, such as ``right.table``, with a ``message``.
    All errors are reported together, so an edited registry can be checked before deployment.
    """
    return BackOffice(spark, data_dir).registry().faults()


def report_run_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report header for each valid entry with a configured or discoverable key.

    Seven numbered rows of ``field_name`` and ``field_value`` per comparison: its name and
    description, both sources with their connection ids, and the key.
    """
    office = BackOffice(spark, data_dir)
    return header_fields(
        office.dictionary().resolve_keys(office.registry().definitions())
    )


def declared_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered primary key columns of every table in both databases.

    One row per connection, owner and table that has a primary key constraint, with its
    ``key_columns`` and whether it is ``enabled``. A disabled key still counts as declared.
    """
    return BackOffice(spark, data_dir).dictionary().declared_keys()


def catalog_key_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each table can be compared on its declared key or needs a configured one.

    Returns ``left_key`` and ``right_key`` with a ``verdict``: resolved, key_mismatch, no_key, or
    left_only/right_only for a table that exists in only one database.
    """
    return BackOffice(spark, data_dir).dictionary().key_agreement(*CONNECTIONS.values())


def table_repair_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each database's tables topologically so parents are repaired before their children.

    One row per table with its ``parent_count`` and ``wave``. Tables in the same wave can be
    repaired in parallel. Tables in or downstream of a foreign key cycle have no wave and need
    manual review.
    """
    return BackOffice(spark, data_dir).dictionary().repair_order()


def schema_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns of the three table pairs are compared, skipped or mismatched in type.

    One row per pair and column name, with its position and type on each side and its
    ``column_role``. Only schemas are read. Raises if the key is empty or a key column is missing
    from either side.
    """
    office = BackOffice(spark, data_dir)
    alignment_dfs = []
    for definition in (CRM, LINES, LEDGER_DEFINITION):
        layout = Layout(*[side.schema for side in office.sides(definition)], definition)
        pair_name = F.lit(definition.name).alias("pair_name")
        alignment_dfs.append(layout.describe(spark).select(pair_name, "*"))
    return union_all(alignment_dfs)


def stage_extract_chunks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the text extract as a typed table and return both valid and rejected records.

    One row per record, deduplicated across resent chunks. Valid records are written to ``staged``.
    Malformed records are written to ``quarantine`` with their raw text and ``reject_reason``.
    """
    lines = read_chunks(spark, BackOffice(spark, data_dir).path("crm_extract"))
    records, rejects = stage_extract(
        lines, EXTRACT_FORMAT, resolve_output_dir(spark, output_dir)
    )
    return records.unionByName(rejects.drop("record_text"), allowMissingColumns=True)


def stage_null_cleanup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the source ledger with empty strings and NaN normalized to null.

    This avoids false differences when only one side can store such values. All rows and types are
    preserved. Overwrites any existing staged table and returns the new one.
    """
    cleaned = normalize_nulls(
        BackOffice(spark, data_dir).table("ledger_left"), empty_text=True
    )
    return export(cleaned, resolve_output_dir(spark, output_dir), "staged")
