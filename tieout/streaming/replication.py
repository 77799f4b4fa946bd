"""Streaming replication checks on the change data capture (CDC) feed of a primary and a replica."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.distributed.joins import join_lookup
from tieout.feeds.versions import ReplicatedTable
from tieout.frames import create_local_df, unpivot
from tieout.functions.columns import named, make_struct
from tieout.functions.times import (
    DAY,
    SECOND,
    epoch_micros,
    floor_to_multiple,
    start_of_hour,
)
from tieout.operators.status import ABSENT
from tieout.plans.definition import SIDES
from tieout.session import run_concurrently
from tieout.storage.files import AnyPath
from tieout.storage.scratch import TemporaryTable
from tieout.streaming.monitor import Monitor, without_nearby_copies


class StatusTracker(Monitor):
    """Incrementally maintains ``key_status`` and ``last_changed_at`` for each key.

    Streaming state holds the latest change per key and side. The initial snapshot and the statuses
    are partitioned by key, so a micro-batch reads and rewrites only partitions containing its keys.
    """

    output_mode = "update"

    def __init__(self, source: ReplicatedTable, base_path: AnyPath):
        super().__init__(source.left.sparkSession, base_path)
        self.source = source
        self.started = self.table("started", source.key)
        self.statuses = self.table("statuses", source.key)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        latest_df = self.source.newest(stream_df)
        if not self.statuses.exists():
            null_changed_at = (
                F.lit(None)
                .cast(stream_df.schema["changed_at"].dataType)
                .alias("last_changed_at")
            )
            aligned_df = self.source.start().to(latest_df.schema.toNullable())
            snapshot_df = self.started.replace(aligned_df).read()
            self.statuses.replace(
                self.source.starting_statuses(snapshot_df).select("*", null_changed_at)
            )
        return latest_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_absent = F.col("key_status") == ABSENT
        statuses_df = self.source.statuses_after(
            batch_df, self.started.read_near(batch_df)
        )
        with TemporaryTable(statuses_df) as updates_df:
            self.statuses.merge(updates_df, delete=is_absent, batch=batch_id)

    def findings(self) -> DataFrame:
        return self.statuses.read()


class HourlyChangeCounter(Monitor):
    """Counts each side's changes by operation and commit hour. A persistent ``shortfall`` on the
    right indicates stalled replication. Streaming state holds seen change IDs and the counts.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, base_path: AnyPath):
        super().__init__(spark, base_path)
        self.hours = self.table(
            "hours", ["hour_start", "op"], part=F.year("hour_start")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        hourly_counts_df = (
            stream_df.filter(F.col("side").isin(*SIDES))
            .select("change_id", "changed_at", "op", "side")
            .transform(without_nearby_copies)
            .dropDuplicates(["change_id"])
            .groupBy(start_of_hour(F.col("changed_at")).alias("hour_start"), "op")
            .agg(
                *[
                    F.count_if(F.col("side") == side).alias(f"{side}_changes")
                    for side in SIDES
                ]
            )
            .withColumn("shortfall", F.col("left_changes") - F.col("right_changes"))
        )
        self.hours.create(hourly_counts_df.schema)
        return hourly_counts_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.merge(batch_df, batch=batch_id)

    def findings(self) -> DataFrame:
        return self.hours.read()


class ReplayAlerts(Monitor):
    """Raises an alert for each left-side change not replayed on the right within ``seconds``.

    A replay is a right-side change with matching ``signature`` columns and an equal or later
    timestamp. Timeouts use event time: an unmatched change stays pending until the feed contains a
    row more than ``seconds`` newer. An alert is retracted when a replay within the allowed lag
    arrives late. This rules out a stream-stream join, which can neither retract output nor accept
    rows older than its watermark.

    Uses tables instead of streaming state: ``replays`` holds the replays seen so far, ``waiting``
    holds the pending changes, and ``clock`` holds the feed's maximum event time.
    """

    stateful = False

    def __init__(
        self,
        spark: SparkSession,
        base_path: AnyPath,
        signature: Sequence[str],
        seconds: int,
    ):
        super().__init__(spark, base_path)
        self.signature = list(signature)
        self.allowed = seconds * SECOND
        self.alerts = self.table(
            "alerts", ["change_id"], part=floor_to_multiple(F.col("micros"), DAY)
        )
        self.waiting = self.table("waiting")
        self.replays = self.export("replays")
        self.clock = self.table("clock")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        signature_cols = [named(name) for name in self.signature]
        event_micros = epoch_micros(F.col("changed_at")).alias("micros")
        changes_df = stream_df.select(
            "change_id", *signature_cols, "changed_at", event_micros, "side"
        )
        self.alerts.create(changes_df.drop("side").schema)
        self.waiting.create(changes_df.drop("side").schema)
        self.replays.create(changes_df.select(*signature_cols, "micros").schema)
        self.clock.create("micros bigint")
        return changes_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        event_micros = F.col("micros")
        event_times_df = batch_df.select(event_micros, event_micros.alias("arrived"))
        event_times_df = event_times_df.unionByName(
            self.clock.read(), allowMissingColumns=True
        )
        batch_min_micros, feed_max_micros = event_times_df.agg(
            F.min("arrived"), F.max(event_micros)
        ).first()
        if batch_min_micros is None:
            return
        max_event_time_df = create_local_df(
            self.spark, [(feed_max_micros,)], "micros bigint"
        )
        replays_df = batch_df.filter(F.col("side") == "right").select(
            *map(named, self.signature), event_micros
        )
        run_concurrently(
            self.spark,
            lambda: self.clock.replace(max_event_time_df, batch=batch_id),
            lambda: self.replays.append(replays_df, batch=batch_id),
        )

        # The batch cannot affect rows before this cutoff. Older daily alert partitions are pruned
        # without being listed, and older replays are skipped using Parquet statistics.
        cutoff_micros = batch_min_micros - self.allowed
        is_recent = event_micros >= cutoff_micros
        pending_df = (
            batch_df.filter(F.col("side") == "left")
            .drop("side")
            .union(self.waiting.read())
        )
        alerts_df = self.alerts.read(
            from_part=cutoff_micros - cutoff_micros % DAY
        ).filter(is_recent)
        changes_df = (
            pending_df.withColumn("alerted", F.lit(False))
            .union(alerts_df.withColumn("alerted", F.lit(True)))
            .groupBy(*map(named, pending_df.columns))
            .agg(F.bool_or("alerted").alias("alerted"))
        )
        is_overdue = event_micros + self.allowed < feed_max_micros
        is_replayed = F.col("replayed")
        with TemporaryTable(
            self._judge(changes_df, self.replays.read().filter(is_recent))
        ) as evaluated_df:
            alert_updates_df = evaluated_df.filter(
                F.when(F.col("alerted"), is_replayed).otherwise(
                    is_overdue & ~is_replayed
                )
            )
            # Write alerts first: if the job stops between writes, old pending rows are reevaluated.
            self.alerts.merge(alert_updates_df, delete=is_replayed, batch=batch_id)
            still_pending_df = evaluated_df.filter(~is_replayed & ~is_overdue).drop(
                "alerted", "replayed"
            )
            self.waiting.replace(still_pending_df, batch=batch_id)

    def findings(self) -> DataFrame:
        return self.alerts.read().drop("micros")

    def _judge(self, changes_df: DataFrame, replays_df: DataFrame) -> DataFrame:
        """Add the ``replayed`` flag without joining each change to every matching replay.

        Event time is split into buckets as wide as the allowed lag. A replay within that lag falls
        in the change's bucket or the next, so it is enough to check the latest replay in the same
        bucket and the earliest in the next.
        """
        event_micros = F.col("micros")
        signature_cols = [named(name) for name in self.signature]
        time_bucket = floor_to_multiple(event_micros, self.allowed)
        candidate_structs = [
            make_struct(slot=time_bucket, here=event_micros, next=None),
            make_struct(slot=time_bucket - self.allowed, here=None, next=event_micros),
        ]
        replay_bounds_df = (
            unpivot(replays_df, candidate_structs, keep=signature_cols)
            .groupBy(*signature_cols, "slot")
            .agg(F.max("here").alias("here"), F.min("next").alias("next"))
        )
        bucketed_df = changes_df.withColumn("slot", time_bucket)
        is_within_lag = (F.col("here") >= event_micros) | (
            F.col("next") <= event_micros + self.allowed
        )
        return (
            join_lookup(
                bucketed_df,
                replay_bounds_df,
                [*self.signature, "slot"],
                spread_by=["change_id"],
            )
            .withColumn("replayed", is_within_lag.eqNullSafe(True))
            .drop("slot", "here", "next")
        )
