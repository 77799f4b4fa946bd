"""Intermediate tables stored in the cluster's checkpoint directory to survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tieout.storage.files import Location, UniqueFolder

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_root(spark: SparkSession) -> Location:
    """The library's folder within the shared one that ``spark.checkpoint.dir`` names.

    Without that setting it lies in the warehouse, which all executors share as well.
    """
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or Location(spark, spark.conf.get("spark.sql.warehouse.dir")) / "tieout-scratch"
    )
    return Location(spark, shared_dir) / "tieout"


def new_scratch_folder(spark: SparkSession, prefix: str) -> UniqueFolder:
    """Return a uniquely named folder under the scratch root."""
    return UniqueFolder(scratch_root(spark), prefix)


class TemporaryTable:
    """A DataFrame materialized to scratch storage, which truncates its lineage.

    Unlike ``checkpoint()``, a Parquet table supports column pruning, gives Spark accurate size
    statistics, and can be deleted as soon as the next step has consumed it. As a context manager,
    it returns the materialized DataFrame and deletes the files on exit.
    """

    def __init__(self, rows: DataFrame, spark: SparkSession | None = None):
        self._folder = new_scratch_folder(spark or rows.sparkSession, "rows")
        self.rows = self._folder.create_rows(rows)

    def remove(self) -> None:
        """Delete the files. DataFrames that read them can no longer be evaluated."""
        self._folder.remove()

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_: object) -> None:
        self.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a ``TemporaryTable`` and return a DataFrame backed by it.

    The table is deleted when the enclosing ``scratch_scope`` exits, and kept if there is none.
    """
    table = TemporaryTable(rows)
    if (scope := _SCOPE.get()) is not None:
        scope.callback(table.remove)
    return table.rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the intermediate tables materialized within the block when it exits.

    Results must be written or collected within the block.
    """
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield
