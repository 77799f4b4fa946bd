"""Probabilistic record linkage: match records across both sides without a join key.

Uses the Fellegi-Sunter model ("A theory for record linkage", 1969). Rows whose key is unchanged
estimate how often each column agrees for true matches, and random pairs of the same rows estimate
how often it agrees by chance. The ratio of the two gives the match weight.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from math import ceil, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, StringType

from tieout.distributed.joins import join_lookup
from tieout.frames import unpivot
from tieout.functions.columns import all_of, named, make_struct
from tieout.functions.text import fold_case, null_if_empty, remove_whitespace
from tieout.plans.definition import SIDES
from tieout.session import parallel_map
from tieout.sources.staging import normalize_nulls
from tieout.storage.scratch import materialize

MISSING, EQUAL, CLOSE, APART = range(4)
# Thresholds for CLOSE: edit distance for strings, relative difference for numbers.
MAX_EDIT_DISTANCE = 2
MAX_RELATIVE_DIFFERENCE = 1e-3
# Levenshtein distance takes quadratic time, so longer strings are only compared for equality.
MAX_LEVENSHTEIN_LENGTH = 1_000
# Minimum match probability required to link two records.
MIN_MATCH_PROBABILITY = 0.9
# Prevents the odds from overflowing a double.
_MAX_LOG_ODDS = 600.0
# Non-matches are sampled within buckets of about this many rows, regardless of cluster size.
_ROWS_PER_BUCKET = 10_000


@dataclass(frozen=True)
class LinkageModel:
    """Models the log odds that two rows match as a ``prior`` plus a weight for each column's
    agreement level."""

    prior: float
    weights: list[list[float]]

    def log_odds(self, levels: Sequence[Column]) -> Column:
        """Return the log odds of a match, given one agreement level per column."""
        match_weights = (
            F.get(F.lit(weights), level) for weights, level in zip(self.weights, levels)
        )
        return sum(match_weights, F.lit(self.prior))


class RecordLinker:
    """Links right rows to left rows by comparing their ``match_columns``.

    The unique ``key`` is only used to label training pairs and identify rows in the output.
    """

    def __init__(
        self, left: DataFrame, right: DataFrame, key: str, match_columns: Sequence[str]
    ):
        self.key = key
        self.types = {name: left.schema[name].dataType for name in match_columns}
        values = F.struct(
            *[
                _normalize_value(named(name), dtype).alias(name)
                for name, dtype in self.types.items()
            ]
        )
        normalized_dfs = [
            normalize_nulls(df).select(named(key), values).toDF(f"{side}_id", side)
            for side, df in zip(SIDES, (left, right))
        ]
        self.left, self.right = parallel_map(
            left.sparkSession, materialize, normalized_dfs
        )

    def fit(self, training_filter: Column) -> LinkageModel:
        """Fit the model on rows whose key exists on both sides and satisfies ``training_filter``."""
        training_df = (
            self.right.toDF(self.key, "right")
            .filter(training_filter)
            .toDF("left_id", "right")
        )
        # The previous row in hash order serves as a randomly sampled non-match.
        left_count = max(self.left.count(), 1)
        bucket = F.pmod(
            F.xxhash64("left_id"), F.lit(ceil(left_count / _ROWS_PER_BUCKET))
        )
        hash_window = Window.partitionBy(bucket).orderBy(
            F.xxhash64("left_id", "left"), "left_id"
        )
        examples = F.array(
            make_struct(same=True, right=F.col("right")),
            make_struct(same=False, right=F.col("stranger")),
        )
        counts_df = (
            self.left.join(training_df, "left_id")
            .withColumn("stranger", F.lag("right").over(hash_window))
            .select("left", F.inline(examples))
            .select(
                "same", F.posexplode(F.array(*self._levels())).alias("place", "level")
            )
            .groupBy("same", "place", "level")
            .count()
        )
        counts = Counter(
            {
                (is_match, index, level): n
                for is_match, index, level, n in counts_df.collect()
            }
        )

        def smoothed_probability(is_match: bool, index: int, level: int) -> float:
            non_null_count = sum(
                counts[is_match, index, agreement]
                for agreement in (EQUAL, CLOSE, APART)
            )
            return (counts[is_match, index, level] + 0.5) / (non_null_count + 1.5)

        weights = [
            [0.0]
            + [
                log(
                    smoothed_probability(True, i, level)
                    / smoothed_probability(False, i, level)
                )
                for level in (EQUAL, CLOSE, APART)
            ]
            for i in range(len(self.types))
        ]
        # Prior: a right row is equally likely to be new or matched, uniformly over the left rows.
        return LinkageModel(-log(left_count), weights)

    def link(self, model: LinkageModel, blocking_columns: Sequence[str]) -> DataFrame:
        """Return each right key with its matching left key as ``linked_<key>`` and the match
        ``confidence``. Both are null if no candidate reaches the match threshold.

        A right row is scored against each left row that some combination of its ``blocking_columns``
        values uniquely identifies. A value shared by several left rows yields no candidate by itself.
        For right rows that remain unlinked, those blocks are subdivided by the remaining columns.
        Blocks are never cross-joined, and there is no size limit on the blocks to subdivide.
        """
        left = _with_blocking_keys(self.left, "left", blocking_columns)
        candidates = materialize(
            _find_candidate_pairs(
                left, _with_blocking_keys(self.right, "right", blocking_columns)
            )
        )
        links = materialize(self._best(model, self.right, candidates))
        is_linked = F.isnotnull("confidence")
        unlinked_ids = links.filter(~is_linked).select(
            named(self.key).alias("right_id")
        )
        unlinked_df = materialize(
            self.right.join(unlinked_ids, "right_id", "left_semi")
        )

        right = _with_blocking_keys(unlinked_df, "right", blocking_columns)
        blocks = materialize(right.select("signature").distinct())
        block_count = blocks.count()
        left = join_lookup(
            left,
            blocks,
            ["signature"],
            spread_by=["left_id"],
            how="inner",
            table_rows=block_count,
        )
        remaining_columns = [
            name for name in self.types if name not in blocking_columns
        ]
        refined_candidates = _find_candidate_pairs(
            _split(left, "left", remaining_columns),
            _split(right, "right", remaining_columns),
        )
        previous_candidates = candidates.join(unlinked_ids, "right_id", "left_semi")
        second_pass_links = self._best(
            model,
            unlinked_df,
            materialize(refined_candidates.union(previous_candidates).distinct()),
        )
        return links.filter(is_linked).union(second_pass_links)

    def _best(
        self, model: LinkageModel, right: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        pairs = join_lookup(
            candidates, self.left, ["left_id"], spread_by=["right_id"], how="inner"
        )
        odds = F.exp(F.least(model.log_odds(self._levels()), F.lit(_MAX_LOG_ODDS)))
        # Normalize over all candidates plus the possibility that the row is new.
        confidence = F.round(F.max("odds") / (1 + F.sum("odds")), 9)
        is_match = confidence >= MIN_MATCH_PROBABILITY
        return (
            right.join(pairs, "right_id", "left")
            .withColumn("odds", F.when(F.isnotnull("left_id"), odds))
            .groupBy(F.col("right_id").alias(self.key))
            .agg(
                F.when(is_match, F.max_by("left_id", "odds")).alias(
                    f"linked_{self.key}"
                ),
                F.when(is_match, confidence).alias("confidence"),
            )
        )

    def _levels(self) -> list[Column]:
        left, right = F.col("left"), F.col("right")
        return [
            _agreement_level(left[name], right[name], dtype)
            for name, dtype in self.types.items()
        ]


def _find_candidate_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pair right and left rows that share a blocking key which is unique on the left side."""
    left, right = (
        df.select(f"{side}_id", "signature") for side, df in zip(SIDES, (left, right))
    )
    # A blocking key with one row per side yields its pair from the aggregation, without a join.
    unique_left_blocks = materialize(
        left.unionByName(right, allowMissingColumns=True)
        .groupBy("signature")
        .agg(
            *[F.min(f"{side}_id").alias(f"{side}_id") for side in SIDES],
            *[F.count(f"{side}_id").alias(f"{side}_rows") for side in SIDES],
        )
        .filter((F.col("left_rows") == 1) & (F.col("right_rows") > 0))
        .withColumn("signature", F.when(F.col("right_rows") > 1, F.col("signature")))
        .select("right_id", "left_id", "signature")
        .distinct()
    )
    one_to_many = unique_left_blocks.filter(F.isnotnull("signature")).drop("right_id")
    joined_df = join_lookup(
        right,
        one_to_many,
        ["signature"],
        spread_by=["right_id"],
        table_rows=one_to_many.count(),
    )
    pairs = unique_left_blocks.unionByName(joined_df.filter(F.isnotnull("left_id")))
    return pairs.select("right_id", "left_id").distinct()


def _split(blocked_df: DataFrame, side: str, columns: Sequence[str]) -> DataFrame:
    """Refine each blocking key by each of ``columns``, by all, and by each leave-one-out subset."""
    names = [f"value_{index}" for index in range(len(columns))]
    hashes = {
        name: F.xxhash64(F.col(side)[column]) for name, column in zip(names, columns)
    }
    sizes = sorted({1, max(len(names) - 1, 0), len(names)})
    subsets = [subset for size in sizes for subset in combinations(names, size)]
    refined_keys = [
        make_struct(signature=F.xxhash64("signature", F.lit(i), *subset))
        for i, subset in enumerate(subsets)
    ]
    return unpivot(blocked_df.withColumns(hashes), refined_keys, keep=[f"{side}_id"])


def _with_blocking_keys(
    df: DataFrame, side: str, blocking_columns: Sequence[str]
) -> DataFrame:
    """Explode each row into one hashed key per combination of its non-null ``blocking_columns``."""
    values = {
        f"value_{index}": F.col(side)[name]
        for index, name in enumerate(blocking_columns)
    }
    hashed_df = df.withColumns(
        {
            name: F.when(value.isNotNull(), F.xxhash64(value))
            for name, value in values.items()
        }
    )
    blocking_keys = []
    for size in range(1, len(values) + 1):
        for subset in combinations(values, size):
            blocking_key = F.xxhash64(F.lit(len(blocking_keys)), *subset)
            blocking_keys.append(
                F.when(
                    all_of(map(F.isnotnull, subset)),
                    make_struct(signature=blocking_key),
                )
            )
    return unpivot(hashed_df, blocking_keys, keep=[f"{side}_id", side])


def _normalize_value(value: Column, data_type: DataType) -> Column:
    is_string = isinstance(data_type, StringType)
    return null_if_empty(fold_case(remove_whitespace(value))) if is_string else value


def _agreement_level(left: Column, right: Column, data_type: DataType) -> Column:
    level = F.when(left.isNull() | right.isNull(), MISSING).when(left == right, EQUAL)
    if isinstance(data_type, StringType):
        is_short = F.length(left) <= MAX_LEVENSHTEIN_LENGTH
        level = level.when(
            is_short & (F.levenshtein(left, right, MAX_EDIT_DISTANCE) >= 0), CLOSE
        )
    elif isinstance(data_type, FractionalType):
        left = left.cast("double")
        right = right.cast("double")
        min_magnitude = F.least(F.abs(left), F.abs(right))
        level = level.when(
            F.abs(left - right) < MAX_RELATIVE_DIFFERENCE * min_magnitude, CLOSE
        )
    return level.otherwise(APART)
