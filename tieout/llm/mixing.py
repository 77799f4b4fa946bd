"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents, repeated for a limited number of epochs, that emits
words at a rate equal to its target weight. A document's *virtual finish time* is when its last word
is emitted (Demers, Keshav and Shenker, "Analysis and simulation of a fair queueing algorithm",
1989). Sorted by finish time, every prefix of the stream contains the sources in their target
proportions, so the mix is the longest prefix that fits the budget.

Only sizes and hashes are sorted. The text is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.distributed.joins import join_lookup
from tieout.distributed.ordering import add_running_aggregates, sum_measure
from tieout.frames import null_safe_join
from tieout.functions.columns import make_unique_name, named
from tieout.llm.documents import WORD_PATTERN, text_or_empty
from tieout.storage.scratch import materialize


@dataclass(frozen=True)
class Mix:
    """A planned source mix. ``stream`` has one row per selected document and ``epoch``, with its
    ``finish_time`` and its word offset in training order (``words_before``)."""

    stream: DataFrame
    _docs: DataFrame
    _sizes: DataFrame
    _sources: DataFrame
    _source_count: int
    _seed: int

    def sources(self) -> DataFrame:
        """Return each ``source`` with its ``source_size``, ``target`` and ``taken`` word counts."""
        return self._sources.select("source", "source_size", "target", "taken")

    def shares(self) -> DataFrame:
        """Return each input row's ``size``, source statistics, ``copies`` and words ``taken``."""
        sources = self._sources.drop("taken")
        copies = _copy_count(F.col("draw"), F.col("last"))
        return self._by_source(self._sizes, sources, F.col("draw")).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).alias("taken"),
            "source",
            copies.alias("copies"),
        )

    def documents(self) -> DataFrame:
        """Return the input rows, each repeated as many times as it appears in the mix."""
        last_col, copy_col = (
            make_unique_name(name, self._docs.columns) for name in ("last", "copy")
        )
        cutoffs = self._sources.select("source", F.col("last").alias(last_col))
        shuffle_key = _shuffle_key(self._seed)
        repeats = F.array_repeat(F.lit(0), _copy_count(shuffle_key, F.col(last_col)))
        repeated = self._by_source(self._docs, cutoffs, shuffle_key).withColumn(
            copy_col, F.explode(repeats)
        )
        return repeated.select(*map(named, self._docs.columns))

    def _by_source(
        self, df: DataFrame, lookup: DataFrame, shuffle_key: Column
    ) -> DataFrame:
        return join_lookup(
            df,
            lookup,
            ["source"],
            spread_by=[shuffle_key],
            table_rows=self._source_count,
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``budget`` words, defaulting to the total word count of ``docs``.

    ``weights`` has a ``weight`` per ``source``. The budget is allocated by weight, with each source
    capped at ``max_epochs`` times its size and the excess redistributed to the others. Null is
    treated as a regular source, and sources without a positive weight are excluded. Documents are
    never split, and those without words have size 0. Rows with the same id, text and source are
    queued together and selected equally often. The result is deterministic for a given seed,
    regardless of partitioning.
    """
    if max_epochs < 1:
        raise ValueError("max_epochs must be 1 or more")
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    sizes = materialize(
        docs.select("doc_id", "source", word_count, _shuffle_key(seed).alias("draw"))
    )
    positive_weights = weights.filter(F.col("weight") > 0).groupBy("source")
    sources = materialize(
        null_safe_join(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
            positive_weights.agg(F.sum(F.col("weight").cast("double")).alias("weight")),
            ["source"],
            "left",
        ).fillna(0, "weight")
    )
    source_count, total_words = sources.agg(
        F.count("*"), F.zeroifnull(F.sum("source_size"))
    ).first()
    budget = total_words if budget is None else budget
    targets = _with_targets(sources, budget, max_epochs)

    queue_items = sizes.groupBy("source", "draw").agg(
        F.min("doc_id").alias("doc_id"), F.sum("size").alias("size")
    )
    queues = add_running_aggregates(
        queue_items, ["source"], ["draw"], sent=sum_measure(F.col("size"))
    )
    cumulative_words = (
        F.col("epoch") * F.col("source_size") + F.col("sent_before") + F.col("size")
    )
    scheduled = (
        join_lookup(
            queues, targets, ["source"], spread_by=["draw"], table_rows=source_count
        )
        .filter(F.col("target") > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn("finish_time", cumulative_words / F.col("target") * budget)
        .select("doc_id", "source", "draw", "epoch", "size", "finish_time")
    )
    order_by = ["finish_time", "source", "epoch", "draw"]
    merged = add_running_aggregates(
        scheduled, [], order_by, words=sum_measure(F.col("size"))
    ).drop("words_total")
    stream = merged.filter(F.col("words_before") + F.col("size") <= budget)

    cutoffs = stream.groupBy("source").agg(
        F.max(F.struct("epoch", "draw")).alias("last"), F.sum("size").alias("taken")
    )
    source_plan = materialize(
        null_safe_join(targets, cutoffs, ["source"], "left").fillna(0, "taken")
    )
    return Mix(stream.drop("draw"), docs, sizes, source_plan, source_count, seed)


def _with_targets(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` word count using water-filling.

    Raises the level (words per unit of weight) until the uncapped sources use the remaining budget.
    """
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        capped_words, uncapped_weight = sources.agg(
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or (budget - capped_words) / uncapped_weight <= level:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), weight * level)
            )
        level = (budget - capped_words) / uncapped_weight


def _shuffle_key(seed: int) -> Column:
    """Return the seeded hash that orders documents within their source's queue."""
    return F.xxhash64(F.lit(seed), "doc_id", text_or_empty())


def _copy_count(shuffle_key: Column, cutoff: Column) -> Column:
    """Count a document's copies in the mix, given its source's last selected item, ``cutoff``."""
    return F.zeroifnull(cutoff["epoch"] + (shuffle_key <= cutoff["draw"]).cast("int"))
