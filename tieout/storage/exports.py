"""Export results as plain Parquet folders that any tool can read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tieout.frames import create_local_df
from tieout.functions.columns import named
from tieout.storage.files import AnyPath, Location, OwnedFolder


def export(
    df: DataFrame, parent: AnyPath, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``parent/name`` with ``df`` and return a DataFrame that reads the written files.

    Only a previous export of the same name is overwritten; any other non-empty folder at that path
    raises an error. Spark's ``_SUCCESS`` file marks a complete export.
    """
    folder = OwnedFolder(Location(df.sparkSession, parent), name, f"the export {name}")
    df.write.parquet(folder.start_afresh().path, "append", list(partition_by) or None)
    return folder.read_rows(df.schema).select(*map(named, df.columns))


class IncrementalExport:
    """An append-only Parquet sink that stores each micro-batch exactly once."""

    def __init__(self, spark: SparkSession, parent: AnyPath, name: str):
        self.folder = OwnedFolder(Location(spark, parent), name, f"the export {name}")

    def create(self, schema: StructType) -> None:
        """Initialize the folder with a schema so that it is readable before the first batch."""
        if not self.folder.claim().matching("*.parquet"):
            self.append(create_local_df(self.folder.spark, [], schema), batch="start")

    def append(self, df: DataFrame, *, batch: int | str) -> None:
        """Append a batch idempotently, replacing any files from a previous attempt."""
        self.folder.discard("_pending")
        pending = self.folder / "_pending"
        df.write.parquet(pending.path)
        for name in self.folder.matching(f"batch-{batch}-*"):
            self.folder.discard(name)
        for name in pending.matching("part-*"):
            self.folder.move(f"_pending/{name}", f"batch-{batch}-{name}")
        self.folder.discard("_pending")

    def read(self) -> DataFrame:
        """Read all batches written so far."""
        return self.folder.read_rows()
