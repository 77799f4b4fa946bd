"""SparkSession setup tuned for reconciliation, plus config, metrics and concurrency helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from queue import Empty, SimpleQueue
from threading import Thread
from typing import Any, TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import Observation, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only. These settings do not affect results.
TUNING_CONF = {
    # Prefer shuffled hash join to sort-merge join when AQE finds all shuffle partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # With about 15 or more compared columns, the generated method exceeds the JVM's JIT size
    # limit. Falling back from whole-stage codegen then halves the runtime.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

METRICS_WAIT_SECONDS = 30


def start_session(
    app_name: str = "tieout", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster config override ``TUNING_CONF``."""
    conf = SparkConf().setAppName(app_name)
    # Recording the Python call site of every expression makes wide comparisons slow to plan.
    conf.setIfMissing("spark.python.sql.dataFrameDebugging.enabled", "false")
    # Reports and micro-batches reuse more generated classes than the default codegen cache holds.
    conf.setIfMissing("spark.sql.codegen.cache.maxEntries", "1000")
    conf.setAll(list((settings or {}).items()))
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    for key, value in TUNING_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def get_observed_metrics(observation: Observation) -> dict[str, Any] | None:
    """Return the observed metrics of a completed action, or None if they are unavailable.

    Metrics are delivered through Spark's listener bus, which may drop events under load.
    Without a timeout, ``Observation.get`` would then block indefinitely.
    """
    metrics_queue = SimpleQueue()
    Thread(target=lambda: metrics_queue.put(observation.get), daemon=True).start()
    try:
        return metrics_queue.get(timeout=METRICS_WAIT_SECONDS) or None
    except Empty:
        return None


def parallel_map(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run an independent Spark action per item concurrently, in the caller's job group and context."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument callables concurrently using ``parallel_map``."""
    return parallel_map(spark, lambda action: action(), actions)
