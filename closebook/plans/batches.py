"""Batches of late-arriving claim records, grouped by booking date."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.errors import BatchRejectedError
from closebook.functions.periods import period_of
from closebook.functions.sql import is_in, recode

BASE_LOAD = "BASE"
"""The batch id of all rows written by the base load."""

LATE_SUFFIX = "_LATE"
"""The suffix appended to the booking date in a late batch id."""

BATCH_ID = f"concat(replace(string(booking_date), '-', ''), '{LATE_SUFFIX}')"
"""SQL expression for the batch id of a late-arriving row."""

PRIOR_MONTH = period_of("add_months(booking_date, -1)")
"""SQL expression for a late-arriving row's default close-through month: the month before its booking date."""


@dataclass(frozen=True, order=True)
class Batch:
    """A batch's booking parameters: its booking date and the last closed month.

    A stream may post several times with the same parameters; ``increment`` distinguishes those postings.
    """

    booking_date: date
    closed_through: str
    increment: str = ""

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", self.closed_through):
            raise BatchRejectedError(
                f"the close-through month must be written yyyy-MM, not {self.closed_through!r}"
            )
        if self.closed_through >= self.period:
            raise BatchRejectedError(
                f"closing through {self.closed_through} leaves {self.period} no open month to post in"
            )

    @classmethod
    def on(cls, booking_date: date, close_lag: int = 1) -> Batch:
        """Create a batch whose close-through month is ``close_lag`` months before its booking month."""
        year, month = divmod(
            booking_date.year * 12 + booking_date.month - 1 - close_lag, 12
        )
        return cls(booking_date, f"{year:04d}-{month + 1:02d}")

    @property
    def id(self) -> str:
        """``yyyyMMdd_LATE``, followed by any increment, so that ids sort in booking order."""
        date_str = self.booking_date.isoformat().replace("-", "")
        return (
            f"{date_str}{LATE_SUFFIX}_{self.increment}"
            if self.increment
            else f"{date_str}{LATE_SUFFIX}"
        )

    @property
    def period(self) -> str:
        """The booking month."""
        return self.booking_date.isoformat()[:7]


def list_batches(late_df: DataFrame, close_lag: int = 1) -> list[Batch]:
    """List the batches of a late extract in booking order. There is at most one per calendar day."""
    booking_dates = late_df.select("booking_date").distinct().collect()
    return sorted(
        Batch.on(booking_date, close_lag) for (booking_date,) in booking_dates
    )


def tag_as_base_load(df: DataFrame) -> DataFrame:
    """Set ``batch_id`` to the base load's id."""
    return df.withColumn("batch_id", F.lit(BASE_LOAD))


def filter_by_batch_ids(df: DataFrame, batch_ids: Iterable[str]) -> DataFrame:
    """Return the rows whose ``batch_id`` is in ``batch_ids``."""
    return df.filter(is_in("batch_id", batch_ids))


def closed_through(batches: Iterable[Batch]) -> str:
    """Build a SQL expression that maps ``batch_id`` to the batch's close-through month."""
    return recode("batch_id", {batch.id: batch.closed_through for batch in batches})
