"""Shared helpers for corpus operators: word splitting, row ids and intermediate tables."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.distributed.ordering import take_ordered, numbered
from tieout.functions.columns import make_unique_name
from tieout.session import default_settings
from tieout.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_DISK_USAGE_CONF = {
    # Otherwise shuffle files stay on disk until the driver JVM runs garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(col_name), F.lit(""))


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def with_row_ids(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a unique, ordered row id column and return the DataFrame and the column name.

    Uses ``doc_id`` if it is unique and non-null. Otherwise the rows are numbered and materialized,
    ordered by ``doc_id`` (nulls last) with the SHA-256 of the text as the tiebreaker.
    """
    id_col = make_unique_name("row_id", docs.columns)
    row_count, distinct_id_count = docs.agg(
        F.count("*"), F.count_distinct("doc_id")
    ).first()
    if row_count == distinct_id_count:
        return docs.withColumn(id_col, F.col("doc_id").cast("bigint")), id_col
    order_by = [F.col("doc_id").asc_nulls_last(), F.sha2(text_or_empty(), 256)]
    count_col = make_unique_name("row_count", docs.columns)
    return (
        materialize(numbered(docs, [], order_by, id_col, count_col).drop(count_col)),
        id_col,
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate an expression inside an array function for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def expand_struct(struct_col: Column) -> Column:
    """Expand a struct into columns, evaluating it once regardless of later selects or filters."""
    return F.inline(F.array(struct_col))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Sample up to ``max_docs`` documents and return their ``text`` joined with ``labels``.

    ``labels`` must have one row per ``doc_id``. Ids are sampled by hash. The limit allows the
    sample to be broadcast, which avoids shuffling the text.
    """
    # Pre-filter so that the single-task sort only sees on the order of max_docs rows.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    fraction = 2 * max_docs / max(labels.count(), 1)
    sampled = (
        labels.filter(sample_key <= fraction)
        .orderBy(sample_key, "doc_id")
        .limit(max_docs)
    )
    return docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )


def collect_top_counts(counts: DataFrame, limit: int) -> dict:
    """Collect up to ``limit`` of the most frequent values as a dict of value to ``count``."""
    rows = counts.take(limit + 1)
    if len(rows) > limit:
        rows = take_ordered(
            counts, [-F.col("count"), counts.columns[0]], limit
        ).collect()
    return dict(rows)


def low_disk_usage(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that defaults to zstd compression and eager shuffle file cleanup."""
    return default_settings(spark, _LOW_DISK_USAGE_CONF)
