"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

Each n-gram present in a text is scaled by its log-count ratio, which measures how much more likely
it is in toxic texts than in others. Regularisation then penalises informative n-grams less than the
rest (Wang and Manning, "Baselines and bigrams", 2012). Character n-grams need no word list or
stemmer, and capture inflected forms in any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout.llm.batches import (
    Batches,
    Columns,
    extend_schema,
    map_batches,
    split_text_batches,
)
from tieout.llm.documents import sample_labelled_documents, text_or_empty
from tieout.session import get_shuffle_partitions
from tieout.storage.scratch import TemporaryTable

NGRAM_LENGTHS = (4, 5, 6, 7)
BUCKET_BITS = 22
# Added to each n-gram's document frequency, split between the classes by their prior probabilities.
SMOOTHING_PSEUDOCOUNT = 30
# Only n-grams that indicate toxicity are used, so that benign text cannot dilute toxic content.
MIN_LOG_RATIO = 0.5

_BLOCK_BYTES = 1 << 20
_SEGMENT_CHARACTERS = 1 << 20
_EXAMPLES_PER_TASK = 5_000
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class ToxicityModel:
    """The selected n-gram hash ``buckets``, their ratio-scaled ``weights``, and the ``bias``."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that its text is toxic.

        The score uses the full text and no other input. A null or empty text scores the same as
        one with no informative n-grams. There is no shuffle.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_partition(batches: Batches) -> Iterator[Columns]:
            model = broadcast_model.value
            dense_weights = np.zeros(1 << BUCKET_BITS)
            dense_weights[model.buckets] = model.weights
            bucket_mask = dense_weights != 0
            for block in split_text_batches(batches, _BLOCK_BYTES):
                sums = [
                    dense_weights[ngram_buckets(text, bucket_mask)].sum()
                    for text in block["text"].to_pylist()
                ]
                yield block["doc_id"], (
                    1 + np.tanh((np.array(sums) + model.bias) / 2)
                ) / 2

        texts_df = docs.select("doc_id", text_or_empty().alias("text"))
        return map_batches(
            texts_df,
            score_partition,
            extend_schema(docs.select("doc_id").schema, "score double"),
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    min_g_statistic: float = 8.0,
    l2_penalty: float = 0.3,
) -> ToxicityModel:
    """Train on at most ``max_examples`` of the documents labelled in ``labels`` (doc_id, toxic).

    Null labels are ignored. Texts are deduplicated and count as toxic if any of their labels is. An
    n-gram is used if the G-statistic of its association with the label reaches ``min_g_statistic``.
    ``l2_penalty`` is the regularisation strength relative to the summed loss. If no n-gram is
    selected, every text scores the smoothed fraction of toxic examples.
    """
    any_toxic = F.max(F.col("toxic").cast("boolean").cast("int")).alias("toxic")
    doc_labels_df = (
        labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(any_toxic)
    )
    sample_df = (
        sample_labelled_documents(docs, doc_labels_df, max_examples)
        .groupBy("text")
        .agg(any_toxic)
    )
    with TemporaryTable(sample_df) as examples_df:
        total, num_positive = examples_df.agg(
            F.count("*"), F.zeroifnull(F.sum("toxic"))
        ).first()
        buckets, ratios = _select_informative_ngrams(
            examples_df, num_positive, total - num_positive, min_g_statistic
        )
        if not len(buckets):
            return ToxicityModel(
                buckets, ratios, log((num_positive + 1) / (total - num_positive + 2))
            )
        features_df = _build_features(examples_df, buckets, ratios)
        num_partitions = min(
            ceil(total / _EXAMPLES_PER_TASK), get_shuffle_partitions(docs.sparkSession)
        )
        estimator = LogisticRegression(
            regParam=l2_penalty / total, standardization=False, maxIter=60
        )
        with TemporaryTable(features_df) as train_df:
            model = estimator.fit(train_df.coalesce(num_partitions))
    return ToxicityModel(
        buckets, model.coefficients.toArray() * ratios, model.intercept
    )


def ngram_buckets(text: str, bucket_mask: np.ndarray | None = None) -> np.ndarray:
    """Return a text's sorted, distinct n-gram hash buckets, filtered by ``bucket_mask`` if given.

    Case is ignored, and both ends of the text and all control characters count as spaces.
    """
    text = f" {text.lower()} "
    result = np.empty(0, np.uint32)
    for start in range(0, len(text), _SEGMENT_CHARACTERS):
        segment = text[start : start + _SEGMENT_CHARACTERS + max(NGRAM_LENGTHS) - 1]
        code_points = np.maximum(
            np.frombuffer(segment.encode("utf-32-le"), np.uint32), ord(" ")
        )
        hashes = code_points * _HASH_MULTIPLIER
        parts = [result]
        for length in range(2, max(NGRAM_LENGTHS) + 1):
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[length - 1 :]
            ) * _HASH_MULTIPLIER
            if length in NGRAM_LENGTHS:
                buckets = hashes >> (32 - BUCKET_BITS)
                parts.append(
                    buckets if bucket_mask is None else buckets[bucket_mask[buckets]]
                )
        result = np.sort(np.concatenate(parts))
        result = np.concatenate([result[:1], result[1:][result[1:] != result[:-1]]])
    return result


def _select_informative_ngrams(
    examples_df: DataFrame, num_positive: int, num_negative: int, min_g_statistic: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted buckets associated with the toxic label, and their log-count ratios."""
    partial_counts_df = map_batches(
        examples_df, _count_ngrams, "bucket bigint, clean bigint, toxic bigint"
    )
    counts_df = (
        partial_counts_df.groupBy("bucket")
        .sum("clean", "toxic")
        .toDF(*partial_counts_df.columns)
    )
    clean = F.col("clean")
    toxic = F.col("toxic")
    total = num_positive + num_negative
    cells = [(toxic, num_positive, clean + toxic), (clean, num_negative, clean + toxic)]
    cells += [
        (class_size - observed, class_size, total - marginal)
        for observed, class_size, marginal in cells
    ]
    g_statistic = 2 * sum(
        F.when(
            observed > 0, observed * F.log(observed * total / (class_size * marginal))
        ).otherwise(0)
        for observed, class_size, marginal in cells
    )
    prior = (num_positive + 1) / (total + 2)
    ratio = F.log(
        (toxic / prior + SMOOTHING_PSEUDOCOUNT)
        / (clean / (1 - prior) + SMOOTHING_PSEUDOCOUNT)
    )
    selected_df = counts_df.filter(
        (g_statistic >= min_g_statistic) & (ratio >= MIN_LOG_RATIO)
    )
    table = (
        selected_df.select("bucket", ratio.alias("ratio")).toArrow().sort_by("bucket")
    )
    return table["bucket"].to_numpy(), table["ratio"].to_numpy()


def _count_ngrams(batches: Batches) -> Iterator[Columns]:
    """Yield each bucket's document frequency in the clean and toxic texts of a partition."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for block in split_text_batches(batches, _BLOCK_BYTES):
        for text, label in zip(block["text"].to_pylist(), block["toxic"].to_pylist()):
            counts[label][ngram_buckets(text)] += 1
    nonzero_buckets = np.flatnonzero(counts.any(axis=0))
    yield nonzero_buckets, *counts[:, nonzero_buckets]


def _build_features(
    examples_df: DataFrame, buckets: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Return each example's ``label`` and ``features``, the ratios of its selected n-grams."""
    broadcast_ngrams = examples_df.sparkSession.sparkContext.broadcast(
        (buckets, ratios)
    )
    num_features = len(buckets)

    def extract_features(batches: Batches) -> Iterator[Columns]:
        selected_buckets, log_ratios = broadcast_ngrams.value
        bucket_mask = np.zeros(1 << BUCKET_BITS, bool)
        bucket_mask[selected_buckets] = True
        for block in split_text_batches(batches, _BLOCK_BYTES):
            indices_per_text = [
                selected_buckets.searchsorted(ngram_buckets(text, bucket_mask))
                for text in block["text"].to_pylist()
            ]
            # VectorUDT serialises a sparse vector as (type, size, indices, values).
            yield block["toxic"], [
                (0, num_features, indices, log_ratios[indices])
                for indices in indices_per_text
            ]

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return map_batches(examples_df, extract_features, schema)
