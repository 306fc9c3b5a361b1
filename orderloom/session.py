"""Spark session configuration and concurrent execution of independent actions."""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Without this, adaptive execution leaves a skewed join key in one task whenever splitting it would
# require an extra shuffle, which is the case for every join followed by an aggregation on the join key.
SKEW_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# In a sort or hash table, rows of short, repetitive values take about ten times their compressed size, and a task may
# hold several such structures. Spark's default partition sizes (128 MB input, 64 MB shuffle) would need gigabytes.
TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}
TASK_ROWS = 250_000

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SKEWED_BLOCK_FACTOR_KEY = "spark.shuffle.accurateBlockSkewedFactor"
_MAX_ACCURATE_STATS_PARTITIONS = 2000

# These take effect only if set before the session starts.
STARTUP_SETTINGS = {
    # For shuffles with many partitions, Spark reports average block sizes, which hides skew.
    _SKEWED_BLOCK_FACTOR_KEY: "5",
    # A load generates more classes than the default codegen cache holds, and each streaming run would recompile them.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply defaults for config keys that are not already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def configure_skew_handling(spark: SparkSession) -> SparkSession:
    """Enable skew join optimization, and warn if the startup config prevents skew detection."""
    apply_defaults(spark, SKEW_SETTINGS)
    if (
        get_shuffle_partitions(spark) > _MAX_ACCURATE_STATS_PARTITIONS
        and spark.conf.get(_SKEWED_BLOCK_FACTOR_KEY, None) is None
    ):
        warnings.warn(
            f"with this many shuffle partitions, hot join keys are split only if {_SKEWED_BLOCK_FACTOR_KEY} is set"
        )
    return spark


def configure_table_processing(spark: SparkSession) -> SparkSession:
    """Configure small partition sizes and skew handling to limit the data per task."""
    apply_defaults(spark, TASK_SETTINGS)
    return configure_skew_handling(spark)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings and restore them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive coalescing."""
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(rows: int) -> int:
    """Estimate the number of tasks needed for the given row count."""
    return max(ceil(rows / TASK_ROWS), 1)


@contextmanager
def sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily increase the shuffle partition count if it is too low for the given row count.

    Adaptive execution coalesces small partitions, but cannot split uniformly large ones.
    """
    num_tasks = estimate_task_count(rows)
    with settings(
        spark,
        (
            {_INITIAL_PARTITIONS_KEY: str(num_tasks)}
            if num_tasks > get_shuffle_partitions(spark)
            else {}
        ),
    ):
        configure_skew_handling(spark)
        yield


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent actions as concurrent Spark jobs and return their results in order.

    The jobs inherit the caller's job group and scheduler pool. An exception is raised only after all
    jobs have finished, so no writes are still in progress when the caller handles it.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
