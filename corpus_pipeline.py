"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory described in
``tieout.llm.jobs``, and processes the full output of the previous stage. Every stage except the
last preserves its input columns. All stages accept an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.jaccard import SimilarityConfig, drop_near_duplicates
from tieout.llm.jobs import (
    cyclic_weights,
    quality_model,
    read_documents,
    training_format,
)
from tieout.llm.mixing import plan_mix
from tieout.llm.packing import pack_documents
from tieout.llm.repeats import remove_repeats
from tieout.storage.scratch import TemporaryTable, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    return quality_model(docs, sf_dir).filter(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping each group's lowest id."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, threshold=0.8))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each 100-byte substring and drop documents left empty."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the target source weights."""
    return plan_mix(docs, cyclic_weights(docs)).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence."""
    return pack_documents(docs, training_format())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so
    losing an executor only recomputes part of one stage. A stage's temporary data and input
    checkpoint are deleted as soon as it completes.
    """
    docs = read_documents(spark, sf_dir)
    previous_checkpoint = None
    for _, stage in STAGES:
        with scratch_scope():
            checkpoint = TemporaryTable(stage(spark, docs, sf_dir))
        if previous_checkpoint is not None:
            previous_checkpoint.remove()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs
