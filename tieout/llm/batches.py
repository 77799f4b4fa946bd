"""Utilities for running NumPy code over a partition's Arrow batches in size-bounded blocks."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib.resources import files
from itertools import islice
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tieout.storage.scratch import new_scratch_folder

Batches = Iterable[pa.RecordBatch]
# The columns of one batch in schema order: Arrow arrays, NumPy arrays or lists.
Columns = Sequence

# Keep batches small, because each task holds several copies of a batch outside the JVM heap.
BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_CONTEXTS_WITH_LIBRARY: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterator[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition.

    The library is shipped to the executors, so ``func`` can use any part of it. The session's
    Arrow batch size limit is set to ``BATCH_BYTES`` unless it is already configured.
    """
    spark = df.sparkSession
    _ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Python workers are reused and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def extend_schema(schema: StructType, extra_ddl: str) -> StructType:
    """Return ``schema`` with the columns declared in ``extra_ddl`` appended."""
    return StructType([*schema.fields, *StructType.fromDDL(extra_ddl).fields])


def split_text_batches(batches: Batches, block_bytes: int) -> Batches:
    """Split batches into blocks of at most ``block_bytes`` of ``text``, or one oversized row."""
    for batch in batches:
        _, offsets = flatten_bytes(batch["text"])
        start = 0
        while start < len(batch):
            max_stop = (
                int(
                    np.searchsorted(offsets, offsets[start] + block_bytes, side="right")
                )
                - 1
            )
            stop = max(max_stop, start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def batches_to_rows(batches: Batches, chunk_size: int) -> Iterator[tuple]:
    """Yield rows as tuples, converting at most ``chunk_size`` rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from zip(*batch.slice(start, chunk_size).to_pydict().values())


def rows_to_batches(rows: Iterator[tuple], chunk_size: int) -> Iterator[Columns]:
    """Group row tuples into columnar batches. The inverse of ``batches_to_rows``."""
    while chunk := list(islice(rows, chunk_size)):
        yield list(zip(*chunk))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return non-null string or binary values as a flat byte array and its value offsets."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into an Arrow binary array without copying."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def segment_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment lengths, return each element's segment id and index within that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def _ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors, so that it only needs to be installed on the driver."""
    if spark.sparkContext in _CONTEXTS_WITH_LIBRARY:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        pending = [("tieout", files("tieout"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    zip_path = new_scratch_folder(spark, "library") / f"tieout-{uuid.uuid4().hex}.zip"
    zip_path.create_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.url())
    _CONTEXTS_WITH_LIBRARY.add(spark.sparkContext)
