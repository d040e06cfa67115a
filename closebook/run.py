"""Run metadata added to every row that a job run writes."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_METADATA_SCHEMA = "run_id string, published_at timestamp"


@dataclass(frozen=True)
class Run:
    """A job run, whose ID links the raw rows, audit rows, rule results and ledger lines it writes."""

    id: str
    started_at: datetime

    @classmethod
    def start(cls, run_id: str | None = None) -> Run:
        """Start a run. Pass the ID of an interrupted run to resume it and overwrite its log rows."""
        now = datetime.now(UTC)
        return cls(run_id or f"{now:%Y%m%d%H%M%S}-{uuid.uuid4().hex[:6]}", now)

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add the ``run_id`` and ``published_at`` columns, overwriting any existing values."""
        return df.withColumns(
            {"run_id": F.lit(self.id), "published_at": F.current_timestamp()}
        )


def drop_run_metadata(df: DataFrame) -> DataFrame:
    """Drop the ``run_id`` and ``published_at`` columns."""
    return df.drop("run_id", "published_at")
