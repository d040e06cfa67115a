"""Maintain the period register: add new periods and close them. Closed periods cannot be reopened."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from closebook.errors import BatchRejectedError
from closebook.operators.layout import create_literal_df
from closebook.plans.batches import Batch
from closebook.plans.periods import (
    REGISTER_SCHEMA,
    PeriodClose,
    summarize_period_status,
    update_period_register,
)
from closebook.session import run_concurrently
from closebook.sources.table import Snapshot
from closebook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_CLOSINGS_SCHEMA = (
    "booking_date date, closed_through string, closed_at timestamp, closed_by string"
)


def read_closings(warehouse: Warehouse) -> list[PeriodClose]:
    """Return the recorded closings in booking order. There is at most one per calendar day."""
    snapshot = warehouse.period_closings.snapshot()
    return sorted(
        PeriodClose(
            Batch(row.booking_date, row.closed_through),
            row.closed_at.astimezone(UTC),
            row.closed_by,
        )
        for row in (snapshot.read().collect() if snapshot.number else [])
    )


def extend_closings(
    closings: Sequence[PeriodClose],
    batches: Sequence[Batch],
    closed_by: str | None = None,
) -> list[PeriodClose]:
    """Return the existing closings followed by one for each new batch.

    A batch that is already recorded keeps its close cutoff. A new batch must be later than all recorded
    batches and have an open booking month, and it cannot reopen a month by specifying an earlier cutoff.
    """
    extended, now = list(closings), datetime.now(UTC)
    for batch in sorted(batches):
        if all(
            closing.batch.booking_date != batch.booking_date for closing in extended
        ):
            extended.append(
                PeriodClose(
                    (
                        _carry_forward_close(extended[-1].batch, batch)
                        if extended
                        else batch
                    ),
                    now,
                    closed_by,
                )
            )
    return extended


def _carry_forward_close(previous: Batch, batch: Batch) -> Batch:
    if batch.period <= previous.closed_through:
        raise BatchRejectedError(
            f"{batch.id} cannot be booked: {batch.period} is closed"
        )
    if batch.booking_date < previous.booking_date:
        raise BatchRejectedError(f"{batch.id} cannot be booked after {previous.id}")
    return Batch(batch.booking_date, max(batch.closed_through, previous.closed_through))


def stage_period_tables(
    warehouse: Warehouse,
    periods: DataFrame | None,
    batches: Sequence[Batch],
    closed_by: str | None = None,
) -> list[Snapshot]:
    """Return draft snapshots of the closings and register, adding ``periods`` and the closes from ``batches``."""
    spark = warehouse.spark
    existing_closings = read_closings(warehouse)
    closings = extend_closings(
        existing_closings, batches, closed_by or spark.sparkContext.sparkUser()
    )

    def stage_closings() -> Snapshot:
        if closings == existing_closings:
            return warehouse.period_closings.snapshot()
        rows = [vars(closing) | vars(closing.batch) for closing in closings]
        return warehouse.period_closings.draft(
            create_literal_df(spark, rows, _CLOSINGS_SCHEMA)
        )

    def stage_register() -> Snapshot:
        warehouse.period_register.create(REGISTER_SCHEMA)
        snapshot = warehouse.period_register.snapshot()
        return snapshot.with_base(
            update_period_register(snapshot.read(), periods, closings)
        )

    return run_concurrently(spark, stage_closings, stage_register)


def register_periods(warehouse: Warehouse, periods: DataFrame) -> None:
    """Add new periods to the register, marking them open unless an earlier close covers them."""
    for draft in stage_period_tables(warehouse, periods, []):
        draft.publish()


def close_periods(
    warehouse: Warehouse, batches: Sequence[Batch], closed_by: str | None = None
) -> None:
    """Record each new batch's period close with its timestamp and user, and update the register."""
    for draft in stage_period_tables(warehouse, None, batches, closed_by):
        draft.publish()


def log_period_status(warehouse: Warehouse) -> None:
    """Log the count and range of open and closed periods."""
    for status, count, first_period, last_period in summarize_period_status(
        warehouse.period_register.read()
    ).collect():
        logger.info(
            "%d period(s) from %s to %s are %s",
            count,
            first_period,
            last_period,
            status,
        )
