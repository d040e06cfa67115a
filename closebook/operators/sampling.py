"""Deterministic random sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Return a uniform sample of ``size`` rows, or all rows if there are fewer. ``key`` must be unique.

    Sampling uses a seeded hash of the key, so it is independent of row order, file layout and task
    retries. Each task emits only its local top ``size`` rows.
    """
    return df.orderBy(F.xxhash64(F.lit(seed).cast("bigint"), key), key).limit(size)
