"""Derive late batch status from the target tables and validate which batches can be posted next."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from closebook.errors import BatchRejectedError, IngestionModeConflictError
from closebook.functions.sql import literal, sql
from closebook.plans.batches import BASE_LOAD, LATE_SUFFIX
from closebook.plans.periods import PeriodClose
from closebook.sources.schemas import CLAIM
from closebook.sources.table import Table
from closebook.sources.warehouse import Warehouse


def get_claim_target_tables(warehouse: Warehouse) -> list[Table]:
    """Return the tables written from a batch's quality-checked claims."""
    quality_tables = [
        warehouse.clean(CLAIM),
        warehouse.quarantine(CLAIM),
        warehouse.quality_log,
    ]
    return [
        *quality_tables,
        warehouse.fact_claim,
        warehouse.fraud_triage,
        warehouse.gl_detail,
    ]


def get_batch_target_tables(warehouse: Warehouse) -> list[Table]:
    """Return all tables a batch must write, whether derived from its claims or its journals."""
    journal_tables = [
        warehouse.late_arrival_log,
        warehouse.trial_balance,
        warehouse.trial_balance_by_origin,
    ]
    return [*get_claim_target_tables(warehouse), *journal_tables]


def find_missing_batches(
    tables: Sequence[Table], batch_ids: Collection[str]
) -> set[str]:
    """Return the batch IDs missing from at least one of the tables."""
    return {
        batch_id for table in tables for batch_id in table.snapshot().lacking(batch_ids)
    }


def find_incomplete_batches(warehouse: Warehouse) -> set[str]:
    """Return the IDs of batches written to some but not all of their target tables."""
    snapshots = [table.snapshot() for table in get_batch_target_tables(warehouse)]
    started_ids = {
        part_id
        for snapshot in snapshots
        for part_id in snapshot.parts
        if part_id.endswith(LATE_SUFFIX)
    }
    return {
        batch_id for snapshot in snapshots for batch_id in snapshot.lacking(started_ids)
    }


def require_no_incomplete_batches(batch_ids: Collection[str]) -> None:
    """Raise ``BatchRejectedError`` if any incomplete batch IDs are given."""
    if batch_ids:
        raise BatchRejectedError(
            f"submit {', '.join(sorted(batch_ids))} again first: not all tables have received it"
        )


def require_no_stream_postings(warehouse: Warehouse, job_name: str) -> None:
    """Raise ``IngestionModeConflictError`` if the journal stream has posted.

    The stream would not replay postings that the job overwrites or supersedes.
    """
    if any(
        not part_id.endswith(LATE_SUFFIX) for part_id in _get_posted_part_ids(warehouse)
    ):
        raise IngestionModeConflictError(
            f"{job_name} is refused: this book takes its late claims from the journal stream"
        )


def require_no_batch_postings(warehouse: Warehouse) -> None:
    """Raise ``IngestionModeConflictError`` if the batch job has posted.

    The stream does not track the batch job's rows and would reverse them.
    """
    if any(
        part_id.endswith(LATE_SUFFIX) for part_id in _get_posted_part_ids(warehouse)
    ):
        raise IngestionModeConflictError(
            "the journal stream is refused: this book takes its late claims from the batch job"
        )


def _get_posted_part_ids(warehouse: Warehouse) -> set[str]:
    return {
        *warehouse.gl_detail.snapshot().parts,
        *warehouse.late_arrival_log.snapshot().parts,
    }


def validate_batch_order(
    warehouse: Warehouse, pending_ids: set[str], closings: Sequence[PeriodClose]
) -> None:
    """Raise ``BatchRejectedError`` if a pending batch is out of order or an earlier batch is incomplete.

    A batch must come after all posted journals and, unless it is being replayed, all period closes.
    """
    ledger_snapshot = warehouse.gl_detail.snapshot()
    never_posted_ids = warehouse.late_arrival_log.snapshot().lacking(pending_ids)
    closing_batch_ids = [closing.batch.id for closing in closings]
    for batch_id in ledger_snapshot.lacking(pending_ids):
        latest_id = max(
            [
                *ledger_snapshot.parts,
                *(closing_batch_ids if batch_id in never_posted_ids else []),
            ],
            default=batch_id,
        )
        if batch_id < latest_id:
            raise BatchRejectedError(f"{batch_id} cannot be booked after {latest_id}")
    require_no_incomplete_batches(
        [
            batch_id
            for batch_id in find_incomplete_batches(warehouse) - pending_ids
            if batch_id < max(pending_ids)
        ]
    )


def batch_inventory(warehouse: Warehouse) -> DataFrame:
    """Summarize each late batch across the raw, quarantine, ledger and log tables to verify completeness."""
    return sql(
        f"""WITH held AS (
            SELECT batch_id, 'ledger' AS held_in, amount FROM $ledger
            UNION ALL SELECT batch_id, 'raw', NULL FROM $raw
            UNION ALL SELECT batch_id, 'quarantine', NULL FROM $quarantine
            UNION ALL SELECT batch_id, 'log', NULL FROM $log)
        SELECT batch_id, count_if(held_in = 'raw') AS raw_rows, count_if(held_in = 'quarantine') AS quarantined_rows,
               count_if(held_in = 'ledger') AS ledger_lines, count_if(held_in = 'log') AS log_rows,
               coalesce(sum(amount), 0) AS adjustment
        FROM held WHERE batch_id <> {literal(BASE_LOAD)} GROUP BY batch_id""",
        ledger=warehouse.gl_detail.read(),
        raw=warehouse.raw(CLAIM).read(),
        quarantine=warehouse.quarantine(CLAIM).read(),
        log=warehouse.late_arrival_log.read(),
    )
