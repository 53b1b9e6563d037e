"""Parallelism helpers for ticks with small inputs or independent jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Spark assigns at least this many file bytes to a scan task, regardless of per-row cost.
_MIN_SCAN_BYTES = 4 * 2**20
# Parsing this much compressed JSON already outweighs the task startup overhead.
_MIN_PARSE_BYTES = 64 * 2**10
# Stored JSON expands about 20x when read and parsed.
_MAX_PARSE_BYTES = 8 * 2**20
# Sources without size statistics report a size far above this threshold.
_MAX_KNOWN_BYTES = 2**50
_SMALL_INPUT_BYTES = 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` (the total file size for a stored table)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame) -> bool:
    """Return whether transferring a whole stored table is cheaper than running jobs to avoid it."""
    return estimate_size_bytes(df) < _SMALL_INPUT_BYTES


def estimate_parse_tasks(df: DataFrame) -> int:
    """Choose a task count that limits each task to a few megabytes of a stored table.

    Spark sizes tasks by compressed bytes and never exceeds the session's shuffle partition count,
    so by default per-task memory grows with the table.
    """
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    if size_bytes > _MAX_KNOWN_BYTES:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    usable_cores = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_PARSE_BYTES
    )
    return max(usable_cores, size_bytes // _MAX_PARSE_BYTES + 1)


def repartition_small_input(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input, by ``keys`` if given, to parallelize expensive per-row work.

    An input whose scan already uses all cores is returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(cores, size_bytes // _MIN_PARSE_BYTES)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > 1 and size_bytes < cores * _MIN_SCAN_BYTES
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run ``actions`` concurrently and return their results, or raise the first error in order.

    The actions inherit the caller's job group, so stopping a stream also cancels them.
    """

    @inheritable_thread_target(spark)
    def run_in_session(action: Callable[[], Any]) -> Any:
        # Spark resolves Python data sources through the thread's active session.
        spark._jsparkSession.setActiveSession(spark._jsparkSession)
        return action()

    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, run_in_session, action)
            for action in actions
        ]
        return [future.result() for future in futures]
