"""Learn a short list of human-readable rules that explain most of a comparison's exceptions.

Each *symptom* (left-only, right-only, or a mismatch in one column) is modeled separately, since
different errors have different causes. Rules are learned by sequential covering: greedily add the
condition that best isolates the symptom until none helps, remove the covered keys, and repeat.

All keys are aggregated once. Each later pass advances every symptom's search by one step, counting
only the groups matched by the rules being grown. Only counts per feature level are collected.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate, combinations
from math import log
from operator import sub
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.frames import create_local_df, unpivot
from tieout.functions.columns import any_of, make_struct
from tieout.learning.features import (
    CATEGORY,
    NULL_LEVEL,
    Feature,
    fit_features,
    level_column_names,
    with_feature_levels,
)
from tieout.operators.comparison import Comparison
from tieout.operators.status import LEFT_ONLY, RIGHT_ONLY
from tieout.storage.scratch import TemporaryTable

# Minimum absolute and relative gain in log-likelihood ratio required to add a condition to a rule.
# Random noise stays well below this, even across the millions of conditions evaluated.
MIN_LOG_LIKELIHOOD_RATIO = 20.0
MIN_GAIN = 0.05
# Minimum lift over the symptom's rate among uncovered keys, and minimum share of the symptom that
# a rule must explain. Without these, every single missing order would be reported as a cause.
MIN_LIFT = 2.0
MIN_SHARE = 0.02
# Enough bins for daily granularity over about a year.
DATE_BINS = 400

_ROOT_CAUSES_SCHEMA = """place int, symptom string, conditions string, covered_keys bigint,
    symptom_keys bigint, symptom_rate double, overall_rate double, newly_explained bigint,
    explained_share double"""
_SYMPTOMS_COLUMN = "_tieout_shown"
# Catch-all level for categorical values with too few exceptions to appear in any rule.
_OTHER_LEVEL = 1

# Feature index -> level -> (key count, hit count). A hit is a key that has the symptom.
LevelCounts = dict[int, dict[int, tuple[int, int]]]


class Condition(NamedTuple):
    """A predicate: the feature at index ``place`` has a level from ``first`` to ``last`` inclusive."""

    place: int
    first: int
    last: int

    def describe(self, features: Sequence[Feature]) -> str:
        feature = features[self.place]
        if feature.kind == CATEGORY and self.first != NULL_LEVEL:
            return (
                f"{feature.column} = {feature.steps[self.first - _OTHER_LEVEL - 1]!r}"
            )
        return feature.describe(self.first, self.last)


class Rule(NamedTuple):
    """A conjunction of conditions, with counts of the ``keys`` it covers and the ``hits`` among them."""

    conditions: tuple[Condition, ...] = ()
    keys: int = 0
    hits: int = 0
    evidence: float = 0.0

    def holds(self) -> Column:
        """Return a predicate for the aggregated rows that satisfy all conditions."""
        predicates = [
            f"levels[{c.place}] BETWEEN {c.first} AND {c.last}" for c in self.conditions
        ]
        return F.expr(" AND ".join(predicates) or "true")


@dataclass
class _RuleSearch:
    """Search state for one symptom: total ``keys`` and ``hits``, level counts of the ``uncovered``
    keys, the accepted rules, and the rule in progress (``growing``, None once the search ends).
    """

    symptom: str
    number: int
    keys: int
    hits: int
    features: Sequence[Feature]
    uncovered: LevelCounts = field(default_factory=dict)
    rules: list[Rule] = field(default_factory=list)
    growing: Rule | None = Rule()

    @property
    def base_rate(self) -> float:
        """The symptom's rate among the keys not covered by any rule."""
        uncovered_keys = self.keys - sum(rule.keys for rule in self.rules)
        return (
            (self.hits - sum(rule.hits for rule in self.rules)) / uncovered_keys
            if uncovered_keys
            else 0.0
        )

    def scope(self) -> Column:
        """Return a predicate for rows covered by the rule in progress but by no accepted rule."""
        return self.growing.holds() & ~any_of(rule.holds() for rule in self.rules)

    def advance(self, counts: LevelCounts) -> None:
        """Advance the search by one step, given the level counts within ``scope``."""
        rule, self.uncovered = self.growing, self.uncovered or counts
        self.growing = self._extended(rule, counts)
        if not self.growing and rule.hits >= max(
            MIN_LIFT * self.base_rate * rule.keys, 1
        ):
            self.rules.append(rule)
            for index, levels in counts.items():
                for level, covered in levels.items():
                    remaining = self.uncovered[index]
                    remaining[level] = tuple(map(sub, remaining[level], covered))
            self.growing = self._extended(Rule(), self.uncovered)

    def _extended(self, rule: Rule, counts: LevelCounts) -> Rule | None:
        """Return the rule extended with the best next condition, or None if the gain is too small."""
        base_rate, best = self.base_rate, Rule()
        for index in sorted(
            counts.keys() - {condition.place for condition in rule.conditions}
        ):
            for first, last, key_count, hit_count in _candidate_ranges(
                self.features[index], counts[index], base_rate
            ):
                if (
                    hit_count > base_rate * key_count
                    and hit_count >= MIN_SHARE * self.hits
                ):
                    if (
                        score := _log_likelihood_ratio(key_count, hit_count, base_rate)
                    ) > best.evidence:
                        conditions = (*rule.conditions, Condition(index, first, last))
                        best = Rule(conditions, key_count, hit_count, score)
        required_gain = max(MIN_LOG_LIKELIHOOD_RATIO, MIN_GAIN * rule.evidence)
        return best if best.evidence - rule.evidence >= required_gain else None


def learn_root_causes(
    comparison: Comparison,
    columns: Sequence[str],
    limit: int | None = None,
    categories: Collection[str] = (),
) -> DataFrame:
    """Learn rules over ``columns`` that explain exceptions, ranked by ``place``, up to ``limit``.

    Each rule reports that keys matching its ``conditions`` have its ``symptom`` at ``symptom_rate``,
    compared with ``overall_rate`` across all keys. ``newly_explained`` counts the exceptions that no
    higher-ranked rule explains, and rules are ranked greedily by that count.
    ``explained_share`` is the cumulative fraction of all exceptions explained. List nominal numeric
    columns, such as IDs, in ``categories``.
    """
    symptoms = {
        status: comparison.status == status for status in (LEFT_ONLY, RIGHT_ONLY)
    }
    symptoms |= {
        f"{name} differs": comparison.differs(name)
        for name in comparison.layout.compared
    }
    labeled_df = comparison.pairs.select(
        *[
            comparison.normalized(name, comparison.prevailing(name)).alias(name)
            for name in columns
        ],
        F.array(*symptoms.values()).alias(_SYMPTOMS_COLUMN),
    )
    hit_counts = F.array(
        *[F.count_if(F.col(_SYMPTOMS_COLUMN)[i]) for i in range(len(symptoms))]
    )
    with TemporaryTable(labeled_df) as keys_df:
        total_keys, total_hits = keys_df.agg(F.count("*"), hit_counts).first()
        features = fit_features(
            keys_df, columns, date_steps=DATE_BINS, categories=categories
        )
        features = _with_candidate_values(keys_df, features, hit_counts, total_hits)
        levels = F.array(
            *map(_feature_level, features, level_column_names(features))
        ).alias("levels")
        counts_table = TemporaryTable(
            with_feature_levels(keys_df, features)
            .groupBy(levels, _SYMPTOMS_COLUMN)
            .count()
        )
    searches = [
        _RuleSearch(symptom, i, total_keys, total_hits[i], features)
        for i, symptom in enumerate(symptoms)
    ]
    with counts_table as counts_df:
        while active := [
            search for search in searches if search.hits and search.growing
        ]:
            for search, counts in zip(active, _count_levels(counts_df, active)):
                search.advance(counts)
        return _rank_rules(
            counts_df,
            [(search, rule) for search in searches for rule in search.rules],
            limit,
        )


def _with_candidate_values(
    keys_df: DataFrame,
    features: Sequence[Feature],
    hit_counts: Column,
    total_hits: list[int],
) -> list[Feature]:
    """Set each categorical feature's ``steps`` to the values that could appear in a rule.

    All values are counted, however rare. Only those covering ``MIN_SHARE`` of some symptom are kept,
    which bounds their number. A rule on any other value could never be accepted.
    """
    candidates = {
        index: [] for index, feature in enumerate(features) if feature.kind == CATEGORY
    }
    if value_structs := [
        make_struct(place=index, value=features[index].measure())
        for index in candidates
    ]:
        exceptions_df = unpivot(
            keys_df.filter(F.array_max(_SYMPTOMS_COLUMN)),
            value_structs,
            keep=[_SYMPTOMS_COLUMN],
        ).dropna()
        has_min_support = any_of(
            hit_counts[i] >= max(MIN_SHARE * total, 1)
            for i, total in enumerate(total_hits)
        )
        support_df = exceptions_df.groupBy("place", "value").agg(
            has_min_support.alias("enough")
        )
        for index, value, _ in sorted(support_df.filter("enough").collect()):
            candidates[index].append(value)
    return [
        replace(feature, steps=candidates.get(i, feature.steps))
        for i, feature in enumerate(features)
    ]


def _feature_level(feature: Feature, name: str) -> Column:
    if feature.kind != CATEGORY:
        return F.col(name)
    position = F.array_position(F.lit(feature.steps).cast("array<string>"), F.col(name))
    return F.coalesce(position + _OTHER_LEVEL, F.lit(NULL_LEVEL)).cast("int")


def _log_likelihood_ratio(key_count: int, hit_count: int, base_rate: float) -> float:
    """Return the log-likelihood ratio of the observed hit rate against the base rate."""
    outcomes = ((hit_count, base_rate), (key_count - hit_count, 1 - base_rate))
    return sum(
        count * log(count / (key_count * probability))
        for count, probability in outcomes
        if count
    )


def _candidate_ranges(
    feature: Feature, counts: dict[int, tuple], base_rate: float
) -> Iterator[tuple]:
    """Yield (first level, last level, key count, hit count) for each candidate range of a feature.

    The best range always starts and ends at levels whose symptom rate exceeds the base rate.
    """
    levels = sorted(counts)
    cumulative_keys, cumulative_hits = (
        [0, *accumulate(series)] for series in zip(*map(counts.get, levels))
    )
    endpoints = [
        i
        for i, level in enumerate(levels)
        if counts[level][1] > base_rate * counts[level][0]
    ]
    if feature.kind == CATEGORY:
        ranges = [(i, i) for i in endpoints if levels[i] != _OTHER_LEVEL]
    else:
        ranges = [
            *zip(endpoints, endpoints),
            *combinations([i for i in endpoints if levels[i] != NULL_LEVEL], 2),
        ]
    for lo, hi in ranges:
        yield levels[lo], levels[hi], cumulative_keys[hi + 1] - cumulative_keys[
            lo
        ], cumulative_hits[hi + 1] - cumulative_hits[lo]


def _count_levels(
    counts_df: DataFrame, searches: list[_RuleSearch]
) -> list[LevelCounts]:
    """Count keys and hits per feature level within each search's scope."""
    scopes = {f"scope_{search.number}": search.scope() for search in searches}
    aggregates = []
    for scope, search in zip(map(F.col, scopes), searches):
        predicates = scope, scope & F.col(_SYMPTOMS_COLUMN)[search.number]
        aggregates.append(
            F.array(
                *[F.sum(F.when(p, F.col("count")).otherwise(0)) for p in predicates]
            )
        )
    level_counts_df = (
        counts_df.withColumns(scopes)
        .filter(any_of(map(F.col, scopes)))
        .select("*", F.posexplode("levels").alias("place", "level"))
        .groupBy("place", "level")
        .agg(F.array(*aggregates))
    )
    counts = [defaultdict(dict) for _ in searches]
    for index, level, per_search in level_counts_df.collect():
        for search_counts, pair in zip(counts, per_search):
            search_counts[index][level] = tuple(pair)
    return counts


def _rank_rules(
    counts_df: DataFrame,
    learned_rules: list[tuple[_RuleSearch, Rule]],
    limit: int | None,
) -> DataFrame:
    """Evaluate the rules on all keys and rank them greedily by newly explained exceptions."""
    outcomes = [
        F.when(rule.holds(), F.col(_SYMPTOMS_COLUMN)[search.number])
        for search, rule in learned_rules
    ]
    # One row per combination of rule outcomes. An outcome is null where the rule does not apply.
    patterns = (
        counts_df.groupBy(F.array_max(_SYMPTOMS_COLUMN), F.array(*outcomes))
        .sum("count")
        .collect()
    )
    unexplained = [
        (rule_hits, count)
        for is_exception, rule_hits, count in patterns
        if is_exception
    ]
    total_exceptions = sum(count for _, count in unexplained)

    rows = []
    unranked = list(range(len(learned_rules)))
    explained_count = 0
    while unranked and len(rows) != limit:
        newly_explained = {
            i: sum(count for rule_hits, count in unexplained if rule_hits[i])
            for i in unranked
        }
        best_index = max(newly_explained, key=newly_explained.get)
        unranked.remove(best_index)
        unexplained = [
            (rule_hits, count)
            for rule_hits, count in unexplained
            if not rule_hits[best_index]
        ]
        explained_count += newly_explained[best_index]
        search, rule = learned_rules[best_index]
        covered_keys = sum(
            count
            for _, rule_hits, count in patterns
            if rule_hits[best_index] is not None
        )
        symptom_keys = sum(
            count for _, rule_hits, count in patterns if rule_hits[best_index]
        )
        description = " and ".join(
            condition.describe(search.features) for condition in rule.conditions
        )
        rates = (symptom_keys / covered_keys, search.hits / search.keys)
        metrics = (
            covered_keys,
            symptom_keys,
            *rates,
            newly_explained[best_index],
            explained_count / total_exceptions,
        )
        rows.append((len(rows) + 1, search.symptom, description, *metrics))
    return create_local_df(counts_df.sparkSession, rows, _ROOT_CAUSES_SCHEMA)
