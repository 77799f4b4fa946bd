"""Reconstruct the history of a comparison's results from a change feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.distributed.ordering import (
    max_measure,
    min_measure,
    add_running_aggregates,
    sum_measure,
)
from tieout.feeds.versions import VERSION_COLUMNS, ReplicatedTable
from tieout.functions.columns import any_of, named
from tieout.functions.values import values_differ
from tieout.operators.status import ABSENT, EXCEPTIONS, STATUSES, match_rate
from tieout.plans.definition import SIDES, Rules
from tieout.storage.files import AnyPath
from tieout.storage.scratch import materialize, scratch_scope
from tieout.storage.table import StoredTable


def compute_status_transitions(
    source: ReplicatedTable, feed: DataFrame, event_time: Column
) -> DataFrame:
    """Return each changed key's status ``before`` and ``after`` each ``event_time`` with a change.

    ``event_time`` is ``changed_at`` or a period derived from it. Changes with the same value are
    applied together. A key's initial rows form a first transition, from absent, with a null
    ``moment``.
    """
    # Each version is compared in many transitions, so apply the text rules once up front.
    feed = source.normalize(feed)
    source = source.normalized()
    changes = source.newest(feed, event_time.alias("moment"))
    transitions = add_running_aggregates(
        changes.unionByName(
            source.start(source.changed_keys(feed)), allowMissingColumns=True
        ),
        source.key,
        ["moment"],
        **{name: max_measure(F.col(name)) for name in VERSION_COLUMNS},
    )
    return transitions.select(
        *source.key_columns,
        "moment",
        source.status(*[F.col(f"{name}_before") for name in VERSION_COLUMNS]).alias(
            "before"
        ),
        source.status(
            *[F.coalesce(name, f"{name}_before") for name in VERSION_COLUMNS]
        ).alias("after"),
    )


def get_unchanged_key_statuses(source: ReplicatedTable, feed: DataFrame) -> DataFrame:
    """Return the ``key_status`` of keys with no changes in the feed. These need no sorting."""
    return source.starting_statuses().join(
        source.changed_keys(feed), list(source.key), "left_anti"
    )


def compute_exception_ages(source: ReplicatedTable, feed: DataFrame) -> DataFrame:
    """Return the exceptions open at the end of the feed, with the time each was last opened.

    ``open_since`` is null for a key that has been an exception since the initial snapshot.
    """
    event_time = F.col("moment")
    became_exception = ~F.col("before").isin(*EXCEPTIONS) & F.col("after").isin(
        *EXCEPTIONS
    )
    return (
        compute_status_transitions(source, feed, F.col("changed_at"))
        .groupBy(*source.key_columns)
        .agg(
            F.max(F.struct(event_time, "after"))["after"].alias("key_status"),
            F.max(F.when(became_exception, event_time)).alias("open_since"),
        )
        .unionByName(get_unchanged_key_statuses(source, feed), allowMissingColumns=True)
        .filter(F.col("key_status").isin(*EXCEPTIONS))
    )


def compute_daily_results(source: ReplicatedTable, feed: DataFrame) -> DataFrame:
    """Return the counts a full comparison would report at the end of each ``run_day`` in the feed.

    Instead of running one comparison per day, treat each transition as a delta between two status
    counts and take the cumulative sum. The cost does not grow with the number of days.
    """
    day = F.col("changed_at").cast("date")
    unchanged = get_unchanged_key_statuses(source, feed).select(
        F.lit(None), F.lit(ABSENT), "key_status"
    )
    day_placeholders = feed.select(day, F.lit(ABSENT), F.lit(ABSENT))
    deltas = [
        F.count_if(F.col("after") == s) - F.count_if(F.col("before") == s)
        for s in STATUSES
    ]
    daily_deltas = (
        compute_status_transitions(source, feed, day)
        .select("moment", "before", "after")
        .union(unchanged)
        .union(day_placeholders)
        .groupBy(F.col("moment").alias("run_day"))
        .agg(*[delta.alias(status) for delta, status in zip(deltas, STATUSES)])
    )
    return (
        add_running_aggregates(
            daily_deltas,
            [],
            ["run_day"],
            **{status: sum_measure(F.col(status)) for status in STATUSES},
        )
        .filter(F.isnotnull("run_day"))
        .select(
            "run_day", *[(F.col(f"{s}_before") + F.col(s)).alias(s) for s in STATUSES]
        )
        .select("*", match_rate())
    )


def backfill(
    source: ReplicatedTable,
    feed: DataFrame,
    path: AnyPath,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Upsert the results for ``days`` (by default, every day in the feed) into a history table.

    Each day overwrites only its own row. Returns the full history.
    """
    with scratch_scope():
        results = compute_daily_results(source, feed)
        if days is not None:
            results = results.filter(F.col("run_day").isin(*days))
        history = StoredTable(
            feed.sparkSession, path, ["run_day"], part=F.year("run_day")
        )
        return history.merge(materialize(results)).read()


def match_first_replays(
    feed: DataFrame,
    join_keys: Sequence[str],
    payload: Sequence[str],
    rules: Rules = Rules(),
) -> DataFrame:
    """Match each left change to the first right change that replays it, with no limit on lag.

    A replay has the same ``join_keys`` and an equal or later timestamp, and may match several
    changes. Returns ``replay_change_id``, ``lag_seconds`` and whether the ``payload`` columns match
    (``intact``), all null if there is no replay.

    This is an as-of join. With each key's changes in reverse time order, the first replay is the
    running minimum of the right changes, which avoids joining each change to all of its replays.
    """
    is_left = F.col("side") == "left"
    payload_struct = F.struct(*map(named, payload)).alias("payload")
    changes = (
        feed.filter(F.col("side").isin(*SIDES))
        .select(
            "change_id", "side", "changed_at", *map(named, join_keys), payload_struct
        )
        .distinct()
    )
    replay = F.when(~is_left, F.struct("changed_at", "change_id", "payload"))
    latest_first = [F.desc("changed_at"), is_left, "change_id"]
    with_replays = add_running_aggregates(
        changes, join_keys, latest_first, replay=min_measure(replay)
    )

    first_replay = F.col("replay_before")
    payload_differs = any_of(
        values_differ(
            F.col("payload")[n],
            first_replay["payload"][n],
            feed.schema[n].dataType,
            rules,
        )
        for n in payload
    )
    return with_replays.filter(is_left).select(
        "change_id",
        *map(named, join_keys),
        first_replay["change_id"].alias("replay_change_id"),
        (first_replay["changed_at"] - F.col("changed_at"))
        .cast("bigint")
        .alias("lag_seconds"),
        F.when(first_replay.isNotNull(), ~payload_differs).alias("intact"),
    )
