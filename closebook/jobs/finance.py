"""Publish the ledger, post adjustment journals and keep both trial balances in sync."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from closebook.errors import ClosedPeriodViolationError
from closebook.jobs.periods import stage_period_tables, register_periods
from closebook.plans import journals, ledger, periods, policies
from closebook.plans.batches import Batch, closed_through, filter_by_batch_ids
from closebook.plans.ledger import BOOKED, RESTATED
from closebook.run import RUN_METADATA_SCHEMA, Run
from closebook.session import run_concurrently
from closebook.sources.table import Snapshot, Table
from closebook.sources.warehouse import LATE_ARRIVAL_LOG_SCHEMA, Warehouse

ProgressCallback = Callable[[Table], None]
"""Called with each finance table as soon as a posting has been published to it."""


def publish_finance(
    warehouse: Warehouse, lines: DataFrame, treaties: DataFrame, run: Run
) -> None:
    """Overwrite the ledger tables and the ceded reinsurance summary."""
    run_concurrently(
        warehouse.spark,
        lambda: publish_ledger(warehouse, lines, run),
        lambda: warehouse.reinsurance_ceded.replace(
            run.stamp(policies.reinsurance_ceded(treaties))
        ),
    )


def publish_ledger(
    warehouse: Warehouse, original_lines_df: DataFrame, run: Run
) -> None:
    """Overwrite the ledger and trial balances, register their periods and ensure the late arrival log exists.

    Original lines are booked in their origin period, so one aggregation produces both trial balances.
    """
    ledger_df = warehouse.gl_detail.replace(run.stamp(original_lines_df))
    booked_balances_df = publish_trial_balance(warehouse, ledger_df, BOOKED, run)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.trial_balance_by_origin.replace(
            booked_balances_df.withColumnRenamed(BOOKED, RESTATED)
        ),
        lambda: register_periods(warehouse, periods.get_periods(booked_balances_df)),
    )
    warehouse.late_arrival_log.create(
        f"{LATE_ARRIVAL_LOG_SCHEMA}, {RUN_METADATA_SCHEMA}"
    )


def publish_trial_balance(
    warehouse: Warehouse, lines: DataFrame, period: str, run: Run
) -> DataFrame:
    """Fully rebuild the booked or restated trial balance from ledger lines."""
    return _get_trial_balance_table(warehouse, period).replace(
        run.stamp(ledger.trial_balance(lines, period))
    )


def _get_trial_balance_table(warehouse: Warehouse, period: str) -> Table:
    return {
        BOOKED: warehouse.trial_balance,
        RESTATED: warehouse.trial_balance_by_origin,
    }[period]


def upgrade_ledger(warehouse: Warehouse, run: Run) -> None:
    """Backfill audit columns and the restated trial balance for a ledger that predates late claim handling.

    The existing ledger remains published until the upgraded copy is fully written.
    """
    snapshot = warehouse.gl_detail.snapshot()
    upgraded = snapshot.with_base(
        ledger.with_audit_columns(snapshot.read_base())
    ).publish()
    if not warehouse.trial_balance_by_origin.exists():
        base_balances = warehouse.trial_balance_by_origin.draft(
            run.stamp(ledger.trial_balance(upgraded.read_base(), RESTATED))
        )
        _with_journals(
            base_balances,
            upgraded.read_parts(upgraded.parts),
            RESTATED,
            list(upgraded.parts),
            run,
        ).publish()


def ledger_as_of(warehouse: Warehouse, version: int) -> DataFrame:
    """Read the ledger as of a version, skipping later files. Version 0 is the base load; each batch adds one."""
    snapshot = warehouse.gl_detail.snapshot()
    batch_ids = list(snapshot.parts)
    if not 0 <= version <= len(batch_ids):
        raise ValueError(
            f"the ledger has versions 0 to {len(batch_ids)}, not {version}"
        )
    return (
        snapshot.before(batch_ids[version]).read()
        if version < len(batch_ids)
        else snapshot.read()
    )


def ledger_history(warehouse: Warehouse) -> DataFrame:
    """Return the ledger's version history, with the line count and claim cost as of each version."""
    snapshot = warehouse.gl_detail.snapshot()
    return ledger.build_version_history(
        ledger.trial_balance(snapshot.read(), "batch_id"), list(snapshot.parts)
    )


def post_journals(
    warehouse: Warehouse,
    late_claims_df: DataFrame,
    batches: Sequence[Batch],
    run: Run,
    on_progress: ProgressCallback | None = None,
) -> None:
    """Post adjustments for batches of clean claims to the ledger, log, trial balances and period register."""
    publish_journals(
        warehouse,
        draft_journals(warehouse, late_claims_df, batches, run),
        batches,
        run,
        on_progress,
    )


def publish_journals(
    warehouse: Warehouse,
    lines: Snapshot,
    batches: Sequence[Batch],
    run: Run,
    on_progress: ProgressCallback | None = None,
) -> None:
    """Publish a ledger snapshot containing the journals for ``batches``, along with its derived tables.

    Derived tables are staged and validated first; nothing is published if a closed-period balance would
    change. To recover from a partial publish, pass the stored ledger to complete the remaining tables.
    Period closes between batches take effect only after the months they close have been posted.
    """
    batch_ids = [batch.id for batch in batches]
    journals_df = lines.read_parts(batch_ids)

    def stage_and_validate_booked_balances() -> Snapshot:
        balances = stage_trial_balance(warehouse, journals_df, BOOKED, batch_ids, run)
        if balances.is_draft:
            check_closed_periods(warehouse, balances, batches, run)
        return balances

    booked_draft, restated_draft, log_draft, period_drafts = run_concurrently(
        warehouse.spark,
        stage_and_validate_booked_balances,
        lambda: stage_trial_balance(warehouse, journals_df, RESTATED, batch_ids, run),
        lambda: warehouse.late_arrival_log.snapshot().with_parts(
            run.stamp(journals.arrival_log(journals_df)), batch_ids
        ),
        lambda: stage_period_tables(
            warehouse, periods.get_periods(journals_df), batches
        ),
    )
    # The period tables do not track batch IDs, so publish a table that does last to make partial writes detectable.
    for draft in (lines, log_draft, booked_draft, *period_drafts, restated_draft):
        draft.publish()
        if on_progress:
            on_progress(draft.table)


def draft_journals(
    warehouse: Warehouse,
    late_claims_df: DataFrame,
    batches: Sequence[Batch],
    run: Run,
    booked: DataFrame | None = None,
) -> Snapshot:
    """Stage a ledger snapshot with journals appended for unposted batches. Existing lines are never modified.

    If the claims' ``booked`` lines have already been read, pass them to avoid scanning the ledger.
    """
    snapshot = warehouse.gl_detail.snapshot()
    pending_ids = snapshot.lacking(batch.id for batch in batches)
    if not pending_ids:
        return snapshot
    claims_df = filter_by_batch_ids(late_claims_df, pending_ids)
    if booked is None:
        booked = journals.claim_lines(
            snapshot.read(around=claims_df.select("claim_id")), claims_df
        )
    return snapshot.with_parts(
        run.stamp(
            journals.adjustment_journals(claims_df, booked, closed_through(batches))
        ),
        pending_ids,
    )


def stage_trial_balance(
    warehouse: Warehouse,
    journals_df: DataFrame,
    period: str,
    batch_ids: Sequence[str],
    run: Run,
) -> Snapshot:
    """Stage an incremental trial balance update, replacing only the periods affected by new batches' journals."""
    return _with_journals(
        _get_trial_balance_table(warehouse, period).snapshot(),
        journals_df,
        period,
        batch_ids,
        run,
    )


def _with_journals(
    balances: Snapshot,
    journals_df: DataFrame,
    period: str,
    batch_ids: Sequence[str],
    run: Run,
) -> Snapshot:
    pending_ids = balances.lacking(batch_ids)
    if not pending_ids:
        return balances
    affected_balances_df = ledger.calculate_affected_balances(
        balances.read(), filter_by_batch_ids(journals_df, pending_ids), period
    )
    return balances.with_parts(run.stamp(affected_balances_df), pending_ids)


def check_closed_periods(
    warehouse: Warehouse, booked: Snapshot, batches: Sequence[Batch], run: Run
) -> DataFrame:
    """Compare booked balances before and after each batch, log the results and raise if a closed period changed."""
    comparison_df = periods.closed_period_control(booked.read_history(), batches)
    log_df = warehouse.closed_period_log.put(
        run.stamp(comparison_df), [batch.id for batch in batches]
    )
    violations = [
        f"{row.batch_id} changes {row.changed_balances} balance(s) up to {row.closed_through}"
        for row in log_df.filter("changed_balances > 0").collect()
    ]
    if violations:
        raise ClosedPeriodViolationError("; ".join(violations))
    return log_df
