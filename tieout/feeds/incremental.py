"""Incrementally update staged sources and stored results from a change feed."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.feeds.versions import VERSION_COLUMNS, ReplicatedTable
from tieout.frames import unpivot
from tieout.functions.columns import all_of, named, make_struct
from tieout.operators.status import ABSENT, EXCEPTIONS
from tieout.plans.definition import SIDES
from tieout.storage.files import AnyPath
from tieout.storage.scratch import TemporaryTable, materialize
from tieout.storage.table import StoredTable

# Lifecycle state of an exception between two comparison runs.
NEW, OPEN, RESOLVED = "new", "open", "resolved"


class StagedCopies:
    """A staging table that holds both sides' rows, keyed by ``side`` and the source key.

    Each row records the last change applied to it, and deleted rows are kept as tombstones, so
    late-arriving stale changes can be detected.
    """

    def __init__(self, source: ReplicatedTable, path: AnyPath):
        self.source = source
        self.key = ["side", *source.key]
        self.table = StoredTable(source.left.sparkSession, path, self.key)

    def load(self) -> StagedCopies:
        """Load both initial snapshots, unless the table already exists."""
        if not self.table.exists():
            source = self.source
            left, right = (
                df.select(
                    F.lit(side).alias("side"),
                    *source.key_columns,
                    *source.value_columns,
                )
                for side, df in zip(SIDES, (source.left, source.right))
            )
            initial_metadata = {
                "last_change_id": F.lit(None).cast("bigint"),
                "last_changed_at": F.lit(None).cast("timestamp_ntz"),
                "present": F.lit(True),
            }
            self.table.replace(left.union(right).withColumns(initial_metadata))
        return self

    def apply(self, batch: DataFrame) -> StagedCopies:
        """Upsert changes that are newer than the stored rows. Applying a batch is idempotent."""
        side_versions = [
            F.when(F.isnotnull(name), make_struct(side=side, version=F.col(name)))
            for side, name in zip(SIDES, VERSION_COLUMNS)
        ]
        latest_changes = unpivot(
            self.source.newest(batch), side_versions, keep=self.source.key_columns
        )
        key_cols = [named(name) for name in self.key]
        incoming = latest_changes.select(
            *key_cols,
            "version.values.*",
            F.col("version.change_id").alias("last_change_id"),
            F.col("version.changed_at").alias("last_changed_at"),
            "version.present",
        )
        version_key = F.struct("last_changed_at", "last_change_id")
        # Any change supersedes a snapshot row, so those rows (most of the table) can skip the join.
        previously_changed = self.table.read().filter(F.isnotnull("last_change_id"))
        stored_versions = previously_changed.select(
            *key_cols, version_key.alias("_tieout_held")
        )
        is_newer = F.coalesce(version_key > F.col("_tieout_held"), F.lit(True))
        with TemporaryTable(
            incoming.join(stored_versions, self.key, "left").filter(is_newer)
        ) as updates:
            self.table.merge(updates)
        return self

    def rows(self) -> DataFrame:
        """Return the non-deleted rows, each with its ``last_change_id``."""
        output_cols = [
            *map(named, self.key),
            *self.source.value_columns,
            "last_change_id",
        ]
        return self.table.read().filter("present").select(output_cols)


def split_by_capture_time(feed: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split a feed into ``num_batches`` batches of similar size, in ``captured_at`` order."""
    captured_at = F.col("captured_at")
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    (upper_bounds,) = feed.agg(
        F.percentile_approx(captured_at, percentiles).cast("array<string>")
    ).first()
    split_points = [
        F.lit(bound).cast(feed.schema["captured_at"].dataType)
        for bound in (upper_bounds or [])[:-1]
    ]
    for lower, upper in pairwise([None, *split_points, None]):
        conditions = [] if lower is None else [captured_at > lower]
        conditions += [] if upper is None else [captured_at <= upper]
        yield feed.filter(all_of(conditions))


def compare_incrementally(
    source: ReplicatedTable,
    feed: DataFrame,
    status_table: StoredTable,
    preimage_table: StoredTable,
) -> DataFrame:
    """Update a stored status table through the end of the feed and return the ``turnover``.

    The first call stores a full comparison of the initial snapshots. After that, only keys in the
    feed are compared and upserted, and keys absent from both sides are deleted. ``feed`` must hold
    all changes since the initial snapshots.

    ``preimage_table`` is specific to this run. It records each old status before the merge
    overwrites it, so a retried run reports the same turnover.
    """
    if not status_table.exists():
        status_table.replace(source.starting_statuses())
    with TemporaryTable(source.newest(feed)) as latest_changes:
        updates = materialize(source.statuses_after(latest_changes))
    key = list(source.key)
    status = F.col("key_status")
    saved_preimages = preimage_table.create(status_table.read().schema).read()
    unsaved_keys = updates.select(*source.key_columns).join(
        saved_preimages, key, "left_anti"
    )
    new_preimages = unsaved_keys.join(
        status_table.read_near(updates), key, "left"
    ).fillna(ABSENT, "key_status")
    before = preimage_table.replace(saved_preimages.union(new_preimages)).read()
    current = status_table.merge(updates, delete=status == ABSENT).read()

    unchanged_exceptions = current.filter(status.isin(*EXCEPTIONS)).join(
        updates, key, "left_anti"
    )
    still_open = unchanged_exceptions.select(
        *source.key_columns, status, status, F.lit(OPEN)
    )
    return turnover(before, updates, key).union(still_open)


def turnover(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Classify exceptions as new, resolved or open between two status tables of a comparison."""
    # Struct equality treats null fields as equal, so joining on a struct is null-safe.
    join_key = F.struct(*map(named, key)).alias("key")
    old = before.select(join_key, F.col("key_status").alias("old_status"))
    new = after.select(join_key, F.col("key_status").alias("new_status"))
    status_cols = ["old_status", "new_status"]
    was_open, is_open = (F.col(name).isin(*EXCEPTIONS) for name in status_cols)
    lifecycle_state = F.when(~was_open, NEW).when(is_open, OPEN).otherwise(RESOLVED)
    return (
        old.join(new, "key", "full_outer")
        .fillna(ABSENT, status_cols)
        .filter(was_open | is_open)
        .select("key.*", *status_cols, lifecycle_state.alias("turnover"))
    )
