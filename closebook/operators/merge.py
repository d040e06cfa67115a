"""MERGE, UPDATE and DELETE as functions that return the new state of a table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.operators.joins import exclude
from closebook.operators.versions import first_per_key, get_null_key_rows

DELETE_FLAG = "_removed"
"""Optional boolean tombstone column on a change record: true deletes the key instead of storing the row."""


def upsert(
    target_df: DataFrame,
    changes_df: DataFrame,
    key: str,
    order_column: str | None = None,
) -> DataFrame:
    """Replace all target rows for each changed key with its change records, and insert new keys.

    If ``order_column`` is given, only the latest changes per key are applied. As in SQL, null keys
    never match, so changes with a null key are appended.
    """
    latest_df = changes_df
    if order_column:
        latest_df = first_per_key(
            changes_df, key, f"{order_column} DESC", keep_ties=True
        ).unionByName(get_null_key_rows(changes_df, key))
    extra_columns = [
        name for name in changes_df.columns if name not in target_df.columns
    ]
    return exclude(target_df, changes_df, key).unionByName(
        _drop_deleted(latest_df).drop(*extra_columns)
    )


def with_validity(changes_df: DataFrame, key: str) -> DataFrame:
    """Add ``valid_until`` to each change: the next ``valid_from`` for the same key, or null if there is none."""
    change_times = F.collect_set("valid_from").over(Window.partitionBy(F.expr(key)))
    next_change_time = F.expr(
        "array_min(filter(_moments, moment -> moment > valid_from))"
    )
    return _drop_deleted(
        changes_df.withColumn("_moments", change_times)
        .withColumn("valid_until", next_change_time)
        .drop("_moments")
    )


def _drop_deleted(changes_df: DataFrame) -> DataFrame:
    return (
        changes_df.filter(f"{DELETE_FLAG} IS NOT TRUE").drop(DELETE_FLAG)
        if DELETE_FLAG in changes_df.columns
        else changes_df
    )


def insert_missing(target_df: DataFrame, source_df: DataFrame, key: str) -> DataFrame:
    """Insert source rows whose key is not in the target, leaving existing rows unchanged."""
    return target_df.unionByName(
        exclude(source_df, target_df, key), allowMissingColumns=True
    )


def update_where(
    target_df: DataFrame, condition: str, assignments: Mapping[str, str]
) -> DataFrame:
    """Set columns to SQL expressions on rows matching ``condition``. All expressions read pre-update values."""
    return target_df.withColumns(
        {
            name: F.expr(f"IF({condition}, {value}, {name})")
            for name, value in assignments.items()
        }
    )
