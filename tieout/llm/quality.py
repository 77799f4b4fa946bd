"""Score document quality using only built-in Spark functions.

Trusted texts and the raw corpus are each modelled as a multinomial over hashed unigrams and
bigrams. A document's score is its mean log-likelihood ratio per n-gram (the importance weight of
Xie et al., "Data selection for language models via importance resampling", 2023). Ordinary prose
scores about 0. Text whose n-grams occur in the corpus but not in trusted texts scores much lower.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.frames import union_all
from tieout.functions.columns import ratio, make_struct
from tieout.llm.documents import WORD_PATTERN, expand_struct, let, text_or_empty, words

SYMBOL_PATTERN = r"[#*$%&|<>]"
MIN_WORDS = 10
WINDOW_WORDS = 5
MAX_REPEAT_PERCENT = 20

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
VERDICT_COLUMNS = [*COUNT_COLUMNS, "base_failed", "kept", "score"]

# Log ratios are stored as integer thousandths, so sums are exact regardless of order.
_UNIT = 1000


@dataclass(frozen=True)
class QualityModel:
    """Log ratios per n-gram bucket, and the minimum score required to keep a document."""

    log_ratios: tuple[int, ...]
    threshold: float

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the ``VERDICT_COLUMNS``, computed over each full text without a shuffle.

        ``n_words``, ``word_chars``, ``n_symbols``: word, word character and markup character counts
        ``n_dup_lines``: lines that contain a word and duplicate an earlier line
        ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text
        ``base_failed``: the text has fewer than ten words, or over 20% are in repeated 5-grams
        ``kept``: the base rules pass and the ``score`` meets the threshold

        A null or empty text fails with zero counts and score. Identical texts get the same result.
        """
        return docs.drop(*VERDICT_COLUMNS).select("*", expand_struct(self._verdicts()))

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the quality checks, without adding columns."""
        return docs.filter(self._verdicts()["kept"])

    def _verdicts(self) -> Column:
        def apply_rules(metrics: Column) -> Column:
            too_repetitive = (
                100 * metrics["n_repeat_words"]
                > MAX_REPEAT_PERCENT * metrics["n_words"]
            )
            base_failed = (metrics["n_words"] < MIN_WORDS) | too_repetitive
            passed = ~base_failed & (metrics["score"] >= self.threshold)
            counts = {name: metrics[name] for name in COUNT_COLUMNS}
            return make_struct(
                **counts, base_failed=base_failed, kept=passed, score=metrics["score"]
            )

        text = text_or_empty()
        return let(
            let(words(text), lambda tokens: self._measure(text, tokens)), apply_rules
        )

    def _measure(self, text: Column, tokens: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        return let(
            _hash_words(tokens),
            lambda hashes: make_struct(
                n_words=F.size(tokens).cast("bigint"),
                word_chars=F.length(F.array_join(tokens, "")).cast("bigint"),
                n_symbols=F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("bigint"),
                n_dup_lines=let(lines, _count_duplicates).cast("bigint"),
                n_repeat_words=let(
                    _hash_ngrams(hashes, WINDOW_WORDS), _count_repeated_words
                ).cast("bigint"),
                score=let(_buckets(hashes, len(self.log_ratios)), self._mean_ratio),
            ),
        )

    def _mean_ratio(self, buckets: Column) -> Column:
        # Spark constant-folds this into one array, much faster than building it element by element.
        lookup = F.split(F.lit(" ".join(map(str, self.log_ratios))), " ").cast(
            "array<int>"
        )
        zero = F.lit(0).cast("bigint")
        total = F.aggregate(
            buckets, zero, lambda acc, bucket: acc + F.get(lookup, bucket)
        )
        return total / _UNIT / F.greatest(F.size(buckets), F.lit(1))


def fit_quality(
    corpus: DataFrame,
    trusted: DataFrame,
    threshold: float = -0.2,
    buckets: int = 1 << 18,
    smoothing: float = 5.0,
) -> QualityModel:
    """Fit a quality model from the n-gram counts of all texts in ``corpus`` and ``trusted``.

    A bucket's ratio is its observed count in the trusted texts divided by the count expected from
    the corpus distribution, with ``smoothing`` added to both. Sparse buckets therefore have a ratio
    near 1, and without trusted texts only the base rules reject documents.
    """
    bucket_dfs = [
        _explode_ngram_buckets(corpus, buckets).withColumn("trusted", F.lit(False)),
        _explode_ngram_buckets(trusted, buckets).withColumn("trusted", F.lit(True)),
        corpus.sparkSession.range(buckets, numPartitions=1).selectExpr(
            "int(id)", "NULL"
        ),
    ]
    # Each task shuffles at most one row per bucket, regardless of its input size.
    count_exprs = F.count_if(~F.col("trusted")).alias("raw"), F.count_if(
        "trusted"
    ).alias("target")
    counts = union_all(bucket_dfs).groupBy("bucket").agg(*count_exprs)

    def log_ratio(bucket: Column) -> Column:
        smoothed_ratio = (bucket["target"] + smoothing) / (
            bucket["raw"] * F.col("share") + smoothing
        )
        return F.round(F.log(smoothed_ratio) * _UNIT).cast("int")

    stats = counts.agg(
        F.sort_array(F.collect_list(F.struct("bucket", "raw", "target"))).alias(
            "cells"
        ),
        ratio(F.sum("target"), F.sum("raw"), if_empty=0).alias("share"),
    )
    return QualityModel(
        tuple(stats.select(F.transform("cells", log_ratio)).first()[0]), threshold
    )


def _explode_ngram_buckets(docs: DataFrame, buckets: int) -> DataFrame:
    """Return one ``bucket`` row for each n-gram of each text."""
    bucket_ids = let(
        _hash_words(words(text_or_empty())), lambda hashes: _buckets(hashes, buckets)
    )
    # A plain explode would make Spark evaluate the array again to check whether it is empty.
    exploded = docs.select(bucket_ids.alias("found")).select(
        F.explode_outer("found").alias("bucket")
    )
    return exploded.filter(F.isnotnull("bucket"))


def _hash_words(tokens: Column) -> Column:
    return F.transform(tokens, lambda word: F.xxhash64(word))


def _hash_ngrams(hashes: Column, n: int) -> Column:
    """Hash each sequence of ``n`` consecutive words."""
    first_hashes = F.slice(hashes, 1, F.greatest(F.size(hashes) - (n - 1), F.lit(0)))
    return F.transform(
        first_hashes,
        lambda first, i: F.xxhash64(first, *(hashes[i + j] for j in range(1, n))),
    )


def _buckets(hashes: Column, buckets: int) -> Column:
    ngrams = F.concat(hashes, _hash_ngrams(hashes, 2))
    return F.transform(ngrams, lambda ngram: F.pmod(ngram, F.lit(buckets)).cast("int"))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated windows. Sorting makes duplicate windows adjacent."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                F.get(sorted_windows, i + step)["hash"] for step in (-1, 1)
            )
            return (window["hash"] == prev_hash) | (window["hash"] == next_hash)

        return F.sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        # Each window adds the words up to the next one; ``least`` ignores the null after the last.
        lengths = F.transform(
            starts, lambda start, i: F.least(F.get(starts, i + 1) - start, width)
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x)

    width = F.lit(WINDOW_WORDS)
    sorted_windows = F.sort_array(
        F.transform(windows, lambda window, i: make_struct(hash=window, start=i))
    )
    return F.when(
        _count_duplicates(windows) > 0,
        let(let(sorted_windows, find_repeated_starts), count_covered),
    ).otherwise(0)
