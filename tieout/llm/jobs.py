"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains ``documents.parquet`` (doc_id, text, lang, source, n_chars) and
``labels.parquet`` (doc_id, quality, toxic), which has 0/1 labels for a subset of the documents.
Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.distributed.ordering import numbered
from tieout.llm.documents import sample_labelled_documents, text_or_empty
from tieout.llm.jaccard import SimilarityConfig, near_duplicate_groups
from tieout.llm.mixing import plan_mix
from tieout.llm.packing import pack_documents
from tieout.llm.quality import VERDICT_COLUMNS, QualityModel, fit_quality
from tieout.llm.repeats import find_repeats, remaining_bytes, removed_bytes
from tieout.llm.sharding import shuffle_into_shards
from tieout.llm.token_counts import count_tokens
from tieout.llm.token_files import extract_pieces, write_token_matrices
from tieout.llm.tokens import TokenFormat
from tieout.llm.toxicity import train_toxicity
from tieout.storage.files import AnyPath, Location
from tieout.storage.scratch import new_scratch_folder

SHARDS = 24
ID_BYTES = 8
END_ID = 2
FOLDS = 5
# Maximum number of documents labelled high quality to use as the trusted reference set.
MAX_TRUSTED = 50_000


def read_documents(spark: SparkSession, data_dir: AnyPath) -> DataFrame:
    """Read the document corpus."""
    return (Location(spark, data_dir) / "documents.parquet").read_rows()


def read_labels(spark: SparkSession, data_dir: AnyPath) -> DataFrame:
    """Read the quality and toxicity labels, which cover a subset of the documents."""
    return (Location(spark, data_dir) / "labels.parquet").read_rows()


def quality_model(
    docs: DataFrame, data_dir: AnyPath, max_trusted: int = MAX_TRUSTED
) -> QualityModel:
    """Fit a model contrasting all ``docs`` with up to ``max_trusted`` labelled high quality."""
    labels = read_labels(docs.sparkSession, data_dir)
    trusted_ids = labels.filter(F.col("quality") == 1).select("doc_id").distinct()
    return fit_quality(docs, sample_labelled_documents(docs, trusted_ids, max_trusted))


def cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to the sources, ordered by name with nulls last."""
    sources = numbered(
        docs.select("source").distinct(), [], [F.col("source").asc_nulls_last()]
    )
    return sources.select("source", ((F.col("place") - 1) % 3 + 1).alias("weight"))


def training_format(
    tokenizer_dir: str | None = None, dtype: str = "<u4"
) -> TokenFormat:
    """Return the format for training sequences of 1,024 byte-level BPE token ids."""
    return TokenFormat(
        _tokenizer_file(tokenizer_dir, "byte_bpe_50k.json"), END_ID, 1024, dtype
    )


def toxicity_scores(spark: SparkSession, data_dir: AnyPath) -> DataFrame:
    """Score every document for toxicity, with a fifth of the labels held out for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    docs = read_documents(spark, data_dir)
    model = train_toxicity(docs, read_labels(spark, data_dir).filter(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, data_dir: AnyPath) -> DataFrame:
    """Compute quality metrics for every document and flag whether it is suitable for training."""
    docs = read_documents(spark, data_dir)
    return quality_model(docs, data_dir).judge(docs).select("doc_id", *VERDICT_COLUMNS)


def near_duplicates(spark: SparkSession, data_dir: AnyPath) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(3, 0.9)
    )


def repeated_passages(spark: SparkSession, data_dir: AnyPath) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a checksum of the rest."""
    text, spans = text_or_empty(), F.col("spans")
    return find_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        F.octet_length(text).cast("bigint").alias("n_bytes"),
        removed_bytes(spans).alias("n_removed"),
        F.size(spans).cast("bigint").alias("n_spans"),
        F.sha2(remaining_bytes(text, spans), 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: AnyPath, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document in its best-scoring segmentation with a 32,000-piece vocabulary."""
    model_file = _tokenizer_file(tokenizer_dir, "piece_bpe_32k.model")
    return count_tokens(read_documents(spark, data_dir), model_file)


def shuffled_shards(
    spark: SparkSession, data_dir: AnyPath, num_shards: int = SHARDS
) -> DataFrame:
    """Shuffle the corpus into shards with equal row counts and return each row's shard and slot."""
    text_bytes = text_or_empty().cast("binary")
    sharded = shuffle_into_shards(
        read_documents(spark, data_dir), num_shards, stable_partitions=True
    )
    return sharded.select(
        "doc_id",
        (F.octet_length(text_bytes).cast("bigint") + ID_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: AnyPath) -> DataFrame:
    """Mix the sources by weight and report how many words each document contributes."""
    docs = read_documents(spark, data_dir)
    return plan_mix(docs, cyclic_weights(docs)).shares()


def packed_sequences(
    spark: SparkSession, data_dir: AnyPath, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into training sequences and return each piece's position and checksum."""
    packed = pack_documents(
        read_documents(spark, data_dir), training_format(tokenizer_dir)
    )
    return _with_checksum(packed)


def token_matrices(
    spark: SparkSession,
    data_dir: AnyPath,
    output_dir: AnyPath | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as matrices of 16-bit token ids and return the pieces in those files."""
    target_dir = output_dir or new_scratch_folder(spark, "tokens")
    token_format = training_format(tokenizer_dir, "<u2")
    matrices = write_token_matrices(
        read_documents(spark, data_dir), token_format, target_dir
    )
    return _with_checksum(extract_pieces(matrices))


def _with_checksum(pieces: DataFrame) -> DataFrame:
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> str:
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{filename}"
