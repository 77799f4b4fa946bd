"""Atomic upserts and deletes by key on a partitioned Parquet table."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout.frames import null_safe_join, create_local_df
from tieout.functions.columns import named
from tieout.session import get_shuffle_partitions
from tieout.storage.files import AnyPath, Location, OwnedFolder, escape_glob_path

_PART_COLUMN = "tieout_part"


@dataclass(frozen=True)
class _Commit:
    """Commit metadata, including each partition's path and the last committed batch ID."""

    number: int = 0
    schema: dict | None = None
    hash_parts: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    batch: int = -1


class StoredTable:
    """A Parquet table partitioned by key, with a small commit file that lists the partition paths.

    A merge rewrites only the affected partitions and commits them atomically. Files replaced by one
    commit are deleted by the next, so a DataFrame stays valid across one write. A write whose
    ``batch`` ID is at or below the last committed one is skipped, which makes micro-batch replays
    idempotent. Concurrent writers are not supported.

    By default, keys are hash-partitioned using the shuffle partition count at table creation. Pass
    ``part`` to use a custom partition expression instead. It must evaluate to an integer that never
    changes for a given key, such as its day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: AnyPath,
        key: Sequence[str] = (),
        part: Column | None = None,
    ):
        self.spark = spark
        self.folder = Location(spark, path)
        self.key = list(key)
        self._part = part
        self._files = OwnedFolder(self.folder, "parts", owner="a stored table")

    def exists(self) -> bool:
        return self.commit_number() > 0

    def commit_number(self) -> int:
        """Return the number of commits made to the table."""
        return self._current().number

    def create(self, schema: StructType | str) -> StoredTable:
        """Create an empty table with the given schema if the table does not exist."""
        if not self.exists():
            struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            self._commit(self._current(), None, schema=struct.jsonValue())
        return self

    def read(self, from_part: float = -inf) -> DataFrame:
        """Read the latest snapshot, optionally only the partitions at or above ``from_part``."""
        current = self._existing()
        return self._scan(
            current, [part for part in current.parts if int(part) >= from_part]
        )

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the keys in ``df`` map to."""
        current = self._existing()
        return self._scan(current, self._parts_of(df, current))

    def replace(self, df: DataFrame, *, batch: int | None = None) -> StoredTable:
        """Overwrite the table with ``df``."""
        current = self._current()
        if batch is None or batch > current.batch:
            partitions = self._write(df, current)
            self._commit(current, batch, schema=df.schema.jsonValue(), parts=partitions)
        return self

    def merge(
        self,
        changes: DataFrame,
        *,
        delete: Column | None = None,
        batch: int | None = None,
    ) -> StoredTable:
        """Upsert rows by key, or delete their keys where ``delete`` is true.

        ``changes`` must have one row per key. It is evaluated more than once, so materialize it
        first if it is expensive to compute.
        """
        if not self.key:
            raise ValueError(f"{self.folder} has no key to merge by")
        current = self.create(changes.schema)._current()
        if batch is None or batch > current.batch:
            affected = self._parts_of(changes, current)
            unchanged_df = null_safe_join(
                self._scan(current, affected), changes, self.key, "left_anti"
            )
            upserts_df = (
                changes if delete is None else changes.filter(~delete.eqNullSafe(True))
            )
            casts = [
                named(f.name).cast(f.dataType) for f in unchanged_df.schema.toNullable()
            ]
            partitions = {
                part: path
                for part, path in current.parts.items()
                if part not in affected
            }
            partitions |= (
                self._write(unchanged_df.union(upserts_df.select(casts)), current)
                if affected
                else {}
            )
            self._commit(current, batch, parts=partitions)
        return self

    def _part_of_row(self, current: _Commit) -> Column:
        if self._part is not None:
            return F.zeroifnull(self._part.cast("bigint"))
        return F.pmod(
            F.xxhash64(F.lit(0), *map(named, self.key)), F.lit(current.hash_parts)
        )

    def _parts_of(self, df: DataFrame, current: _Commit) -> set[str]:
        # Hash values depend on the data type, so cast the keys to the table's types first.
        schema = StructType.fromJson(current.schema).toNullable()
        typed_df = df.withColumns(
            {n: named(n).cast(schema[n].dataType) for n in self.key}
        )
        partitions_df = typed_df.select(self._part_of_row(current)).distinct()
        return {str(part) for (part,) in partitions_df.collect()}

    def _scan(self, current: _Commit, partitions: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(current.schema)
        folders = [
            self._files / current.parts[part]
            for part in partitions
            if part in current.parts
        ]
        if not folders:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[escape_glob_path(f.path) for f in folders]
        )

    def _write(self, df: DataFrame, current: _Commit) -> dict[str, str]:
        """Write the next commit's partitions, replacing any left by an interrupted write."""
        version = str(current.number + 1)
        self._files.claim().discard(version)
        partitioned_df = df.withColumn(_PART_COLUMN, self._part_of_row(current)).hint(
            "rebalance", _PART_COLUMN
        )
        partitioned_df.write.partitionBy(_PART_COLUMN).parquet(
            (self._files / version).path
        )
        entries = [folder.partition("=") for folder in (self._files / version).names()]
        return {
            part: f"{version}/{_PART_COLUMN}={part}"
            for column, _, part in entries
            if column == _PART_COLUMN
        }

    def _current(self) -> _Commit:
        if commits := [
            name for name in self._files.names() if name.startswith("commit-")
        ]:
            return _Commit(**json.loads((self._files / commits[-1]).read_text()))
        return _Commit(hash_parts=get_shuffle_partitions(self.spark))

    def _existing(self) -> _Commit:
        current = self._current()
        if not current.number:
            raise FileNotFoundError(f"no table has been stored at {self.folder}")
        return current

    def _commit(self, previous: _Commit, batch: int | None, **updates: object) -> None:
        last_batch = previous.batch if batch is None else batch
        commit = replace(
            previous, number=previous.number + 1, batch=last_batch, **updates
        )
        old_file, new_file = (
            f"commit-{c.number:012d}.json" for c in (previous, commit)
        )
        (self._files.claim() / new_file).create_text(json.dumps(asdict(commit)))
        self._files.keep_only(
            {old_file, new_file, *previous.parts.values(), *commit.parts.values()}
        )
