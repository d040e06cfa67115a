"""Deduplication of rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def first_per_key(
    df: DataFrame,
    key: str,
    order_by: str,
    *,
    within: Sequence[str] = (),
    keep_ties: bool = False,
) -> DataFrame:
    """Keep the first row per non-null key and ``within`` group, sorted by the SQL ``order_by`` clause.

    Spark runs the ``_rank = 1`` filter as a window group limit before and after the shuffle. A hot key with
    many versions or duplicates therefore shuffles one row per input task, and no task sees the whole group.
    """
    rank_function = "rank()" if keep_ties else "row_number()"
    partition_by = ", ".join([key, *within])
    return (
        df.filter(f"{key} IS NOT NULL")
        .selectExpr(
            "*",
            f"{rank_function} OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS _rank",
        )
        .filter("_rank = 1")
        .drop("_rank")
    )


def get_null_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the null-key rows that ``first_per_key`` drops. Requires no shuffle."""
    return df.filter(f"{key} IS NULL")
