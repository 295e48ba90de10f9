"""Spark session setup and helpers for running jobs in a session."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# One order, seller or product may account for a third of a table, so joins need to split skewed partitions.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Without this, shuffle files stay on disk until the JVM garbage-collects the plans that produced them.
SHUFFLE_CLEANUP_SETTINGS = {
    **ADAPTIVE_SETTINGS,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

DEFAULT_SETTINGS = {
    **ADAPTIVE_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows down each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch generates more classes than the default cache size of 100, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

_INPUT_BYTES_PER_PARTITION = 64 << 20
# Above this limit, tracking shuffle blocks costs more than spilling larger partitions.
_MAX_PARTITIONS = 100_000


def build_session(
    app_name: str = "waybill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults; master and sizing come from ``spark-submit``."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def is_single_process(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM (local mode). This excludes ``local-cluster``."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of default parallelism and configured shuffle partitions; autoscaling clusters start small."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", None) or 1),
    )


def shuffle_settings(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    """Return settings that scale the shuffle partition count to the input size, unless it is already configured.

    Adaptive query execution coalesces small partitions but never raises the initial count.
    """
    if spark.conf.get("spark.sql.shuffle.partitions", None) is not None:
        return {}
    num_partitions = min(input_bytes // _INPUT_BYTES_PER_PARTITION, _MAX_PARTITIONS)
    return {
        "spark.sql.shuffle.partitions": str(
            max(num_partitions, spark.sparkContext.defaultParallelism)
        )
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings for the duration of a block, then restore the previous values."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave executors idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
