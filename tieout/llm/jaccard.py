"""Near-duplicate detection using an exact Jaccard self-join over word shingles.

Identical shingle sets are deduplicated first. The rest are paired through the posting lists of
their prefix shingles, and pairs that co-occur often enough are verified in full.

The number of similar pairs in a cluster is quadratic in its size, but few edges are needed to find
the connected component. Entries in a long posting list are therefore first compared with its most
representative entry (the hub), which connects most of a cluster at one comparison per entry, and
then with progressively larger samples of the list. A final pass compares all sets that are still
in different components, so no edge that could change a component is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.distributed.graphs import find_connected_components
from tieout.distributed.joins import join_lookup
from tieout.frames import union_all
from tieout.llm.documents import low_disk_usage, text_or_empty, with_row_ids
from tieout.llm.prefixes import SETS_SCHEMA, PrefixScheme, candidates, postings
from tieout.llm.shingles import profile_sets, rank_sets
from tieout.storage.scratch import TemporaryTable, materialize

# Posting lists are split into tiles of about this many entries to spread them across tasks.
TILE_ENTRIES = 256
# The sample size grows by a factor of REACH_GROWTH per pass. A sampled pass only runs on posting
# lists where it costs less than TRIAL_SHARE of comparing against the full list.
REACH_GROWTH = 64
TRIAL_SHARE = 1 / 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``words``) and minimum Jaccard similarity for a match (``threshold``)."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "words must be 1 or more, and threshold above 0 and at most 1"
            )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's minimum id).

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with too few words forms
    a single shingle. A text that is null or has no words has no shingles and matches nothing. The
    threshold is inclusive. Rows with null or duplicate ids are matched like any others; a
    component's id is null only if all its rows have null ids.
    """
    return _connected_components(*with_row_ids(docs), similarity).drop("id", "is_first")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the first row of each group from ``near_duplicate_groups``, unchanged."""
    docs, row_id = with_row_ids(docs)
    duplicates = _connected_components(docs, row_id, similarity).filter(
        ~F.col("is_first")
    )
    return docs.join(
        duplicates.select(F.col("id").alias(row_id)), row_id, "left_anti"
    ).drop(row_id)


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all similar pairs as ``doc_id``, ``other_id`` and ``jaccard``.

    Documents with identical shingle sets are each paired with the first of them, and only that one
    is paired with other sets. Not suitable for corpora with very large near-duplicate clusters.
    """
    with _open_similarity_join(*with_row_ids(docs), similarity) as join:
        pairs = join.verified(join.meetings(join.in_open_lists(postings(join.sets))))
        for side, other_side, id_col in (
            ("low", "high", "doc_id"),
            ("high", "low", "other_id"),
        ):
            doc_ids = join.classes.select("id", "doc_id").toDF(side, id_col)
            pairs = join_lookup(pairs, doc_ids, [side], spread_by=[other_side])
        members = join.profiles.select("digest", "id", "doc_id").toDF(
            "digest", "row", "other_id"
        )
        duplicates = join_lookup(
            members, join.classes, ["digest"], spread_by=["row"], how="inner"
        )
        duplicates = duplicates.filter(F.col("row") != F.col("id")).select(
            "doc_id", "other_id", F.lit(1.0)
        )
        return materialize(
            pairs.select("doc_id", "other_id", "jaccard").union(duplicates)
        )


def _connected_components(
    docs: DataFrame, row_id: str, similarity: SimilarityConfig
) -> DataFrame:
    with _open_similarity_join(docs, row_id, similarity) as join:
        classes = join.classes.join(join.groups(), "id", "left")
        grouped = classes.filter((F.col("copies") > 1) | F.isnotnull("label"))
        grouped = join.keep(grouped.withColumn("label", F.coalesce("label", "id")))
        roots = grouped.groupBy("label").agg(
            F.min(F.struct("id", "doc_id")).alias("first")
        )
        row_count = grouped.count()
        root_lookup = join_lookup(
            grouped, roots, ["label"], spread_by=["id"], table_rows=row_count
        )
        root_lookup = root_lookup.select("digest", "first")
        root = F.coalesce("first", F.struct("id", "doc_id"))
        return materialize(
            join_lookup(
                join.profiles,
                root_lookup,
                ["digest"],
                spread_by=["id"],
                table_rows=row_count,
            ).select(
                "id",
                "doc_id",
                F.col("size").alias("n_shingles"),
                root["doc_id"].alias("component_id"),
                (root["id"] == F.col("id")).alias("is_first"),
            )
        )


@contextmanager
def _open_similarity_join(
    docs: DataFrame, row_id: str, similarity: SimilarityConfig
) -> Iterator[_SimilarityJoin]:
    id_cols = F.col(row_id).alias("id"), F.col("doc_id").cast("bigint")
    with low_disk_usage(docs.sparkSession), ExitStack() as tables:
        yield _SimilarityJoin(
            docs.select(*id_cols, text_or_empty().alias("text")), similarity, tables
        )


class _SimilarityJoin:
    """Holds the intermediate tables of a similarity join: per-row ``profiles``, equivalence
    ``classes`` of identical shingle sets, and the ``sets`` of classes that may have a match.
    """

    def __init__(
        self, texts: DataFrame, similarity: SimilarityConfig, tables: ExitStack
    ):
        self._tables = tables
        self._scheme = PrefixScheme(
            Fraction(similarity.threshold).limit_denominator(1_000_000)
        )
        self.profiles = self.keep(profile_sets(texts, similarity.words))
        min_aggs = (F.min(name).alias(name) for name in ("id", "doc_id", "size"))
        non_empty = self.profiles.filter(F.col("size") > 0)
        self.classes = self.keep(
            non_empty.groupBy("digest").agg(*min_aggs, F.count("*").alias("copies"))
        )
        describe = self._scheme.describe
        ranked = rank_sets(
            texts, similarity.words, self.profiles, self.classes, describe, SETS_SCHEMA
        )
        self.sets = tables.enter_context(ranked)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a temporary table that lasts until the join is closed."""
        return self._tables.enter_context(TemporaryTable(df))

    def groups(self) -> DataFrame:
        """Return the ``id`` and connected component ``label`` of each set that has a match."""
        edges: list[DataFrame] = []

        def update_components(pairs: DataFrame) -> DataFrame:
            edges.append(self.keep(self.verified(pairs).select("low", "high")))
            return find_connected_components(
                union_all(edges).toDF("node", "neighbour")
            ).toDF("id", "label")

        listed = self.in_open_lists(postings(self.sets))
        sample_size = 1
        while (
            long_lists := listed.filter(F.col("entries") * TRIAL_SHARE > sample_size)
        ).count():
            labels = update_components(
                self._hub_meetings(long_lists)
                if sample_size == 1
                else self.meetings(long_lists, sample_size)
            )
            entry = F.col("entry")
            relabelled = entry.withField(
                "label", F.coalesce("label", entry["id"])
            ).alias("entry")
            entries = listed.join(labels, entry["id"] == F.col("id"), "left")
            listed = self.in_open_lists(
                self.keep(entries.select("shingle", relabelled))
            )
            sample_size *= REACH_GROWTH
        return update_components(self.meetings(listed))

    def in_open_lists(self, entries: DataFrame) -> DataFrame:
        """Filter to entries that may match one with a different label, and add posting list stats:
        the number of ``entries``, the most common label (``main``) and the ``hub`` entry.
        """
        entry = F.col("entry")
        label_stats = entries.groupBy("shingle", entry["label"].alias("label")).agg(
            F.count("*").alias("entries"),
            F.max(entry).alias("hub"),
            F.min(entry["size"]).alias("smallest"),
        )
        list_stats = label_stats.groupBy("shingle").agg(
            F.count("*").alias("labels"),
            F.sum("entries").alias("entries"),
            F.max(F.struct("entries", "label"))["label"].alias("main"),
            F.max("hub").alias("hub"),
            F.min("smallest").alias("smallest"),
        )
        list_stats = list_stats.filter(F.col("labels") > 1).drop("labels")
        listed = join_lookup(
            entries, list_stats, ["shingle"], spread_by=["entry.id"], how="inner"
        )
        return self.keep(
            listed.filter(self._scheme.may_match_any(entry, F.col("smallest")))
        )

    def _hub_meetings(self, listed: DataFrame) -> DataFrame:
        """Generate candidate pairs between each entry and the hub of its posting list."""
        a, b = F.col("entry"), F.col("hub")
        is_candidate = (a["label"] != b["label"]) & self._scheme.may_match(a, b)
        return listed.filter(is_candidate).select(a.alias("a"), b.alias("b"))

    def meetings(self, listed: DataFrame, sample_size: int | None = None) -> DataFrame:
        """Pair each entry outside a list's main label once with each possible match from another
        label. ``sample_size`` limits the targets to a consistent hash sample of about that size.
        """
        entry = F.col("entry")
        a = F.col("a")
        b = F.col("b")
        targets = listed
        target_count = F.least("entries", F.lit(sample_size))
        if sample_size is not None:
            targets = listed.filter(
                F.hash(entry["id"]) / 2**32 + 0.5 < sample_size / F.col("entries")
            )
        num_tiles = F.ceil(target_count / TILE_ENTRIES)
        target_tile = F.pmod(F.xxhash64(entry["id"]), num_tiles).alias("tile")
        all_tiles = F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("tile")
        is_canonical_pair = (b["label"] == F.col("main")) | (a["label"] < b["label"])
        return (
            listed.filter(entry["label"] != F.col("main"))
            .select("shingle", all_tiles, entry.alias("a"))
            .join(
                targets.select("shingle", target_tile, entry.alias("b"), "main"),
                ["shingle", "tile"],
            )
            .filter(is_canonical_pair & self._scheme.may_match(a, b))
            .select("a", "b")
        )

    def verified(self, entry_pairs: DataFrame) -> DataFrame:
        """Return the pairs (``low``, ``high``) that meet the threshold, with their ``jaccard``."""
        pairs = self.keep(candidates(entry_pairs))
        for side, other_side in (("low", "high"), ("high", "low")):
            sets = self.sets.select("id", F.struct("size", "shared")).toDF(
                side, f"{side}_set"
            )
            pairs = join_lookup(
                pairs, sets, [side], spread_by=[other_side], how="inner"
            )
        low = F.col("low_set")
        high = F.col("high_set")
        overlap = F.col("overlap")
        total_size = low["size"] + high["size"]
        return (
            pairs.withColumn(
                "overlap", F.size(F.array_intersect(low["shared"], high["shared"]))
            )
            .filter(self._scheme.is_enough(overlap, total_size))
            .select("low", "high", (overlap / (total_size - overlap)).alias("jaccard"))
        )
