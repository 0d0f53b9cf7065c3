"""SparkSession configuration and helpers for running Spark jobs concurrently."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Split skewed join partitions even if it adds a shuffle.
SKEW_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
# Use RocksDB: the streaming queries never drop late data, so their state outgrows the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Performance tuning only: results do not depend on these settings.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    **SKEW_SETTINGS,
    **STATE_SETTINGS,
    # Text compresses well and is slow to parse, so even small shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Jobs run many short queries, so reduce repeated codegen and plan description overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Per-session reference counts of the active `unless_set` contexts using each setting.
_setting_ref_counts: WeakKeyDictionary[SparkSession, Counter[str]] = WeakKeyDictionary()
_settings_lock = Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, with `settings` overriding the defaults."""
    config = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("deskloom").config(map=config).getOrCreate()


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of the settings that are not already set on the session.

    Contexts may overlap across threads; a setting is unset when the last one using it exits.
    """
    with _settings_lock:
        ref_counts = _setting_ref_counts.setdefault(spark, Counter())
        applied_keys = [
            name
            for name in settings
            if ref_counts[name] or spark.conf.get(name, None) is None
        ]
        for name in applied_keys:
            spark.conf.set(name, settings[name])
        ref_counts.update(applied_keys)
    try:
        yield
    finally:
        with _settings_lock:
            ref_counts.subtract(applied_keys)
            for name in applied_keys:
                if not ref_counts[name]:
                    spark.conf.unset(name)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in order.

    Waits for all steps to finish before returning or raising.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def run_with_bounded_concurrency(
    spark: SparkSession, steps: Iterable[Callable[[], Any]], max_workers: int
) -> None:
    """Like `run_concurrently`, but consume steps lazily and run at most `max_workers` at a time."""
    with ThreadPoolExecutor(max_workers) as pool:
        pending = set()
        for step in steps:
            pending.add(
                pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            )
            done, pending = wait(
                pending, 0 if len(pending) < max_workers else None, FIRST_COMPLETED
            )
            for future in done:
                future.result()
        for future in pending:
            future.result()
