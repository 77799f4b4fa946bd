"""Validate raw run requests and queue the accepted ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.distributed.joins import join_lookup
from tieout.distributed.ordering import numbered
from tieout.plans.entry import NAME_CHARACTERS
from tieout.plans.registry import Registry
from tieout.runs.folders import NO_FOLDER_NAMES, run_folder_column
from tieout.session import run_concurrently
from tieout.storage.exports import export
from tieout.storage.files import AnyPath
from tieout.storage.scratch import TemporaryTable, scratch_scope

ACCEPTED = "accepted"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_comparison_name(conf: Column) -> Column:
    """Extract the ``comparison_name`` string, or null unless ``conf`` is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, ``conf`` is
    wrapped in an array with its own hash as a sentinel, and is accepted only if the second
    parsed element holds that sentinel.
    """
    sentinel = F.xxhash64(conf)
    wrapped = F.concat(
        F.lit("["), conf, F.lit(',{"comparison_name":'), sentinel, F.lit("}]")
    )
    items = F.from_json(
        wrapped, "array<struct<comparison_name: variant>>", _STRICT_JSON_OPTIONS
    )
    name, parsed_sentinel = (F.get(items, index)["comparison_name"] for index in (0, 1))
    is_fully_parsed = F.try_variant_get(parsed_sentinel, "$", "bigint") == sentinel
    is_string = F.schema_of_variant(name) == "STRING"
    return F.when(is_fully_parsed & is_string, F.try_variant_get(name, "$", "string"))


def validate_requests(requests_df: DataFrame, registry: Registry) -> DataFrame:
    """Deduplicate requests and add ``comparison_name`` and ``decision`` columns.

    ``decision`` is either ``accepted`` or the rejection reason.
    """
    deduped_df = requests_df.dropDuplicates(["request_id"])
    deduped_df = deduped_df.withColumn(
        "comparison_name", parse_comparison_name(F.col("conf"))
    )
    names_df = registry.table.select("comparison_name", F.lit(True).alias("known"))
    name = F.col("comparison_name")
    run_id = F.col("run_id")
    decision = (
        F.when(name.isNull(), "no_name")
        .when(
            name.isin(*NO_FOLDER_NAMES) | ~name.rlike(rf"\A[{NAME_CHARACTERS}]+\z"),
            "bad_name",
        )
        .when(F.isnull("known"), "unknown_name")
        .when(run_id.isNull() | run_id.isin(*NO_FOLDER_NAMES), "bad_run_id")
        .otherwise(ACCEPTED)
    )
    joined_df = join_lookup(
        deduped_df,
        names_df,
        ["comparison_name"],
        spread_by=["request_id"],
        table_rows=names_df.count(),
    )
    return joined_df.withColumn("decision", decision).drop("known")


def dispatch(
    requests_df: DataFrame, registry: Registry, output_dir: AnyPath
) -> DataFrame:
    """Write accepted requests to ``output_dir/queue`` and the rest to ``output_dir/quarantine``.

    ``requests_df`` is the full trigger log and both tables are overwritten, so reruns are
    idempotent. Different run IDs can share a ``run_folder``; ``attempt`` numbers the requests
    for each folder chronologically. Returns the union of both tables.
    """
    spark = requests_df.sparkSession
    with scratch_scope(), TemporaryTable(
        validate_requests(requests_df, registry)
    ) as validated_df:
        is_accepted = F.col("decision") == ACCEPTED
        run_dir = run_folder_column(F.col("comparison_name"), F.col("run_id"))
        accepted_df = (
            validated_df.filter(is_accepted)
            .drop("conf")
            .withColumn("run_folder", run_dir)
        )
        order_cols = ["requested_at", "request_id"]
        attempts_df = numbered(accepted_df, ["run_folder"], order_cols, "attempt").drop(
            "group_size"
        )
        queue_df, quarantine_df = run_concurrently(
            spark,
            lambda: export(attempts_df, output_dir, "queue"),
            lambda: export(validated_df.filter(~is_accepted), output_dir, "quarantine"),
        )
    return queue_df.unionByName(quarantine_df, allowMissingColumns=True)
