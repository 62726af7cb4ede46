"""Spark session defaults and helpers for running independent Spark actions concurrently."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results, so jobs can also run on an externally created session.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The next three settings reduce query planning and compilation time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Model fitting makes hundreds of passes, so each task needs enough rows to justify its overhead.
MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 1_000_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("keepbook")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call ``action`` on all items concurrently, so straggler tasks do not idle the cluster."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_steps_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> tuple:
    """Run independent steps concurrently and return their results in order."""
    return tuple(run_concurrently(spark, lambda step: step(), steps))


def estimate_partition_count(
    spark: SparkSession, row_count: int, min_rows: int = MIN_ROWS_PER_TASK
) -> int:
    """Estimate the partition count for CPU-bound work: one per core, given enough rows.

    Uses more partitions if needed to stay within ``MAX_ROWS_PER_TASK``.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / min_rows)
    )
    return max(parallelism, math.ceil(row_count / MAX_ROWS_PER_TASK), 1)
