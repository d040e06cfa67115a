"""Skew-tolerant joins for data in which a hot key, or the null key, accounts for a large share of the rows.

These joins never force a broadcast or trigger a job during planning. The smaller side has one row
per key, and Spark broadcasts it only within the session's broadcast threshold. Above that, adaptive query
execution (AQE) uses shuffle statistics to split every skewed partition, however many keys are hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Left-join a dimension that has at most one row per ``key``, without duplicating or dropping fact rows."""
    return facts.join(_hide_partitioning(dimension, key), key, "left")


def restrict(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Semi-join: keep rows whose ``key``, a column or SQL expression, appears at least once in ``others``."""
    return _membership_join(rows, others, key, "left_semi")


def exclude(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Anti-join: drop rows whose ``key`` appears in ``others``. Rows with a null key are kept."""
    return _membership_join(rows, others, key, "left_anti")


def _membership_join(
    rows: DataFrame, others: DataFrame, key: str, how: str
) -> DataFrame:
    keys_df = others.selectExpr(f"{key} AS _key").distinct()
    return rows.join(_hide_partitioning(keys_df, "_key"), F.expr(f"{key} = _key"), how)


def _hide_partitioning(rows: DataFrame, key: str) -> DataFrame:
    """Hide any existing partitioning of ``rows`` by ``key`` from the planner, without changing values.

    Spark splits a skewed join only if both sides come directly from a shuffle. It would otherwise
    reuse the partitioning of an aggregate or a window, and process a hot key in a single task.
    """
    return rows.withColumn(key, F.greatest(key, key))
