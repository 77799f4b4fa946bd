"""Shared support for streaming checks: a file source, checkpointing and exactly-once sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tieout.session import default_settings
from tieout.storage.exports import IncrementalExport
from tieout.storage.files import AnyPath, Location, escape_glob_path
from tieout.storage.scratch import TemporaryTable
from tieout.storage.table import StoredTable

# RocksDB keeps state off-heap, and changelog checkpointing uploads only each batch's changes.
# Explicit session settings take precedence over these defaults.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession, path: AnyPath, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a folder of Parquet files, or a single file, as a stream."""
    parent, slash, name = escape_glob_path(str(path).rstrip("/")).rpartition("/")
    # Spark requires a directory unless the path is a glob pattern.
    pattern = f"{parent}{slash}{{{name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files more than a week older than the newest file.
    return reader.option("maxFileAge", "36500d").parquet(pattern)


def without_nearby_copies(stream: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle. Without this step,
    every copy of a row resent by a stuck producer would go to the same task, causing skew.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate, stream.schema.toNullable())


class Monitor(ABC):
    """Base class for streaming checks that store their findings in tables under ``folder``.

    A monitor recreated on the same folder resumes from the last checkpoint. Each table tracks the
    batch IDs it contains, so a batch replayed after a restart is stored only once.

    Monitors do not set watermarks, because dropping late rows would produce false discrepancies.
    State therefore grows with the number of distinct keys. It is stored off-heap in RocksDB unless
    the session configures a different state store.
    """

    output_mode = "append"
    # Whether ``prepare`` adds stateful operators.
    stateful = True

    def __init__(self, spark: SparkSession, folder: AnyPath):
        self.spark = spark
        self.folder = Location(spark, folder)

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Create any missing tables and apply the streaming transformations."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def findings(self) -> DataFrame:
        """Return the results as of the latest micro-batch."""

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the streaming query. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", str(self.folder / "checkpoint"))
            .foreachBatch(self._on_batch)
        )
        writer = writer.trigger(**trigger) if trigger else writer
        # A query copies the session configuration when it starts.
        with default_settings(self.spark, _STATE_STORE_CONF):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that arrived since the last run, then stop and return the findings."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.findings()

    def table(
        self, name: str, key: Sequence[str] = (), part: Column | None = None
    ) -> StoredTable:
        """Return an updatable table under the monitor's folder."""
        return StoredTable(self.spark, self.folder / name, key, part)

    def export(self, name: str) -> IncrementalExport:
        """Return an append-only table under the monitor's folder."""
        return IncrementalExport(self.spark, self.folder, name)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.stateful:
            # Cache the batch so its files are read only once across multiple actions.
            try:
                self.store(batch_df.persist(), batch_id)
            finally:
                batch_df.unpersist()
            return
        # Materializing the batch runs its stateful operators exactly once, even if every table
        # then skips it. It also gives Spark size statistics for choosing a join strategy.
        with TemporaryTable(batch_df, self.spark) as materialized_df:
            self.store(materialized_df, batch_id)
