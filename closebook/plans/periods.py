"""Accounting period register and the control that verifies closed periods are unchanged."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.sql import literal, sql
from closebook.operators.layout import create_literal_df
from closebook.operators.merge import insert_missing, update_where
from closebook.plans.batches import Batch
from closebook.plans.ledger import BALANCE_KEY, BOOKED, RESTATED

REGISTER_SCHEMA = "posting_period string, status string, closed_on date, closed_at timestamp, closed_by string"


@dataclass(frozen=True, order=True)
class PeriodClose:
    """The period close that precedes a batch, with its audit timestamp and user."""

    batch: Batch
    closed_at: datetime | None = None
    closed_by: str | None = None


def get_periods(ledger_df: DataFrame) -> DataFrame:
    """Return the posting and origin periods referenced by ledger lines or balances."""
    period_columns = [name for name in (BOOKED, RESTATED) if name in ledger_df.columns]
    return ledger_df.select(F.explode(F.array(*period_columns)).alias("posting_period"))


def build_period_register(ledger_df: DataFrame, batches: Sequence[Batch]) -> DataFrame:
    """Build the period register from a ledger and its batches."""
    empty_df = create_literal_df(ledger_df.sparkSession, [], REGISTER_SCHEMA)
    return update_period_register(
        empty_df, get_periods(ledger_df), [PeriodClose(batch) for batch in batches]
    )


def update_period_register(
    register: DataFrame, periods: DataFrame | None, closes: Sequence[PeriodClose]
) -> DataFrame:
    """Insert missing ``periods`` and booking months as OPEN, then close the periods covered by ``closes``.

    Each period is closed by the earliest close that covers it, even if the period is registered later.
    Closed periods are never reopened.
    """
    booking_months = [{"posting_period": close.batch.period} for close in closes]
    incoming_periods = create_literal_df(
        register.sparkSession, booking_months, "posting_period string"
    )
    if periods is not None:
        incoming_periods = incoming_periods.unionByName(
            periods.filter("posting_period IS NOT NULL")
        )
    merged_df = insert_missing(
        register,
        incoming_periods.distinct().withColumn("status", F.lit("OPEN")),
        "posting_period",
    )
    advancing_closes = _filter_advancing_closes(closes)
    if not advancing_closes:
        return merged_df

    def build_earliest_close_expr(values: Sequence[object]) -> str:
        branches = (
            f"WHEN posting_period <= {literal(close.batch.closed_through)} THEN {literal(value)}"
            for close, value in zip(advancing_closes, values, strict=True)
        )
        return f"CASE {' '.join(branches)} END"

    return update_where(
        merged_df,
        f"status = 'OPEN' AND posting_period <= {literal(advancing_closes[-1].batch.closed_through)}",
        {
            "status": "'CLOSED'",
            "closed_on": build_earliest_close_expr(
                [close.batch.booking_date for close in advancing_closes]
            ),
            "closed_at": build_earliest_close_expr(
                [close.closed_at for close in advancing_closes]
            ),
            "closed_by": build_earliest_close_expr(
                [close.closed_by for close in advancing_closes]
            ),
        },
    )


def _filter_advancing_closes(closes: Sequence[PeriodClose]) -> list[PeriodClose]:
    """Return the closes that advance ``closed_through`` beyond all earlier closes."""
    advancing_closes: list[PeriodClose] = []
    for close in sorted(closes):
        if (
            not advancing_closes
            or close.batch.closed_through > advancing_closes[-1].batch.closed_through
        ):
            advancing_closes.append(close)
    return advancing_closes


def summarize_period_status(register: DataFrame) -> DataFrame:
    """Return the period count and the first and last period for each status."""
    return register.groupBy("status").agg(
        F.count("*").alias("periods"),
        F.min("posting_period").alias("first_period"),
        F.max("posting_period").alias("last_period"),
    )


def closed_period_control(history: DataFrame, batches: Sequence[Batch]) -> DataFrame:
    """Compare each booked balance in a closed period before and after each batch.

    ``history`` holds every row version of the booked trial balance, with the batches that inserted
    (``valid_from``) and superseded it (``valid_until``). Offsetting changes that net to zero are also detected.
    Balances are compared only in batches that change them, and totals are running sums over the batches.
    """
    batch_cutoffs_sql = ", ".join(
        f"{literal(batch.id)}, {literal(batch.closed_through)}" for batch in batches
    )
    cutoffs_sql = ", ".join(
        map(literal, sorted({batch.closed_through for batch in batches}))
    )
    return sql(
        f"""WITH compared AS (
            SELECT batch_id, posting_period,
                   sum(IF(is_new, NULL, balance)) AS old_balance, sum(IF(is_new, NULL, posting_count)) AS old_count,
                   sum(IF(is_new, balance, NULL)) AS new_balance, sum(IF(is_new, posting_count, NULL)) AS new_count
            FROM $history LATERAL VIEW stack(2, valid_from, true, valid_until, false) AS batch_id, is_new
            WHERE batch_id IS NOT NULL GROUP BY batch_id, posting_period, {", ".join(BALANCE_KEY)}),
        per_period AS (
            SELECT batch_id, posting_period, count(new_count) - count(old_count) AS added,
                   coalesce(sum(new_balance), 0) - coalesce(sum(old_balance), 0) AS moved,
                   count_if(NOT (old_balance <=> new_balance AND old_count <=> new_count)) AS changed
            FROM compared GROUP BY batch_id, posting_period),
        figures AS (
            SELECT batch_id, closed_through, added, moved, changed, false AS wanted
            FROM per_period LATERAL VIEW explode(CAST(array({cutoffs_sql}) AS array<string>)) AS closed_through
            WHERE posting_period <= closed_through
            UNION ALL
            SELECT explode(CAST(map({batch_cutoffs_sql}) AS map<string, string>)), 0, 0, 0, true),
        per_close AS (
            SELECT batch_id, closed_through, sum(added) AS added, sum(moved) AS moved, sum(changed) AS changed,
                   bool_or(wanted) AS wanted
            FROM figures GROUP BY batch_id, closed_through),
        running AS (
            SELECT *, sum(added) OVER so_far AS balances_after, sum(moved) OVER so_far AS total_after
            FROM per_close WINDOW so_far AS (PARTITION BY closed_through ORDER BY batch_id))
        SELECT batch_id, closed_through, balances_after - added AS balances_before, total_after - moved AS total_before,
               balances_after, total_after, changed AS changed_balances
        FROM running WHERE wanted""",
        history=history.drop("batch_id"),
    )
