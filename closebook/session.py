"""Spark session setup and helpers for running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Large writes have only two or three partitions (by validation result or source), so they can skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # A full load generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the settings the jobs are tuned for. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("closebook").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions before raising the first failure, so none is left writing in the background.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        # Wrap each action separately, or they would share Spark's thread-local job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently[T, R](
    spark: SparkSession, items: Iterable[T], action: Callable[[T], R]
) -> list[R]:
    """Apply ``action`` to each item using ``run_concurrently``."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
