"""Process claims that arrive after the base load without modifying closed periods.

Every table receives one part per batch, applied in booking order, so each step is idempotent
and an interrupted run can be resumed by resubmitting it. Pending batches share Spark jobs:
large tables are scanned once per pass rather than once per batch, and are never rewritten. After
``compact_tables``, a pass reads only the partitions that contain the IDs it references.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.sql import literal, is_in
from closebook.jobs import finance, ingest
from closebook.jobs.batch_status import (
    get_batch_target_tables,
    validate_batch_order,
    get_claim_target_tables,
    find_missing_batches,
    require_no_stream_postings,
    require_no_incomplete_batches,
    find_incomplete_batches,
)
from closebook.jobs.periods import close_periods, read_closings, extend_closings
from closebook.operators.joins import restrict
from closebook.operators.layout import with_defaults
from closebook.operators.rules import (
    PASS_CONDITION,
    get_invalid_rows,
    summarize_rule_results,
)
from closebook.plans import claims, conform
from closebook.plans.batches import BATCH_ID, Batch, filter_by_batch_ids
from closebook.plans.entities import CLAIM, LATE_CLAIM, POLICY
from closebook.plans.ledger import AUDIT_DEFAULTS
from closebook.run import Run
from closebook.session import map_concurrently, run_concurrently
from closebook.sources.scratch import staged
from closebook.sources.table import Table
from closebook.sources.warehouse import Warehouse, require_tables

logger = logging.getLogger(__name__)

BATCHES_PER_PASS = 12
"""Larger backlogs are split into multiple passes to limit the number of directories each task writes to."""


def run_late_batch(
    warehouse: Warehouse,
    rows: DataFrame,
    booking_date: date,
    closed_through: str | None = None,
    run: Run | None = None,
) -> None:
    """Book claim rows as a single daily batch. By default, close all months before the booking month.

    Rows with a different ``booking_date`` belong to that date's batch and are skipped.
    """
    batch = (
        Batch(booking_date, closed_through)
        if closed_through
        else Batch.on(booking_date)
    )
    dated_df = with_defaults(rows, {"booking_date": literal(booking_date)})
    run_late_batches(warehouse, dated_df, [batch], run or Run.start())


def run_late_batches(
    warehouse: Warehouse,
    rows: DataFrame,
    batches: Sequence[Batch],
    run: Run,
    on_progress: finance.ProgressCallback | None = None,
) -> None:
    """Book the given batches of a late extract in date order, each with its own close cutoff.

    Batches already present in every target table are skipped.
    """
    _prepare_warehouse(warehouse, run)
    pending_ids = find_missing_batches(
        get_batch_target_tables(warehouse), [batch.id for batch in batches]
    )
    if not pending_ids:
        logger.info("run %s has nothing to book", run.id)
        return

    existing_closings = read_closings(warehouse)
    pending_batches = [
        closing.batch
        for closing in extend_closings(existing_closings, batches)
        if closing.batch.id in pending_ids
    ]
    validate_batch_order(warehouse, pending_ids, existing_closings)
    for chunk in batched(pending_batches, BATCHES_PER_PASS):
        _process_batches(warehouse, rows, chunk, run, on_progress)
        logger.info("run %s booked %s", run.id, ", ".join(batch.id for batch in chunk))


def rebook_landed_batches(warehouse: Warehouse, run: Run) -> None:
    """Replay earlier batches after a new base load, using their landed files and recorded close cutoffs."""
    extract = LATE_CLAIM.extract
    batch_ids = list(warehouse.late_arrival_log.snapshot().parts)
    batches = [
        closing.batch
        for closing in read_closings(warehouse)
        if closing.batch.id in batch_ids
    ]
    run_late_batches(
        warehouse,
        warehouse.landing.read_batches(extract.name, extract.schema, batch_ids),
        batches,
        run,
    )


def compact_tables(warehouse: Warehouse) -> None:
    """Compact booked batches into the tables they update, and partition the tables used for batch lookups.

    All ledger versions are retained, and row contents are unchanged.
    """
    require_no_incomplete_batches(find_incomplete_batches(warehouse))
    map_concurrently(
        warehouse.spark,
        [table for table in get_batch_target_tables(warehouse) if table.key],
        Table.compact,
    )
    lookup_tables = [
        warehouse.gl_detail,
        warehouse.clean(POLICY.extract),
        warehouse.dim_party,
    ]
    map_concurrently(warehouse.spark, lookup_tables, Table.partition_base)


def _prepare_warehouse(warehouse: Warehouse, run: Run) -> None:
    """Fail if base tables are missing or stream postings exist, and upgrade an outdated ledger schema."""
    require_no_stream_postings(warehouse, "a late batch")
    require_tables(
        warehouse.raw(CLAIM.extract),
        warehouse.clean(POLICY.extract),
        warehouse.clean(CLAIM.extract),
        warehouse.dim_party,
        warehouse.fact_claim,
        warehouse.fraud_triage,
        warehouse.gl_detail,
        warehouse.trial_balance,
    )
    has_audit_columns = {
        *AUDIT_DEFAULTS,
        "booking_date",
    } <= warehouse.gl_detail.snapshot().columns.keys()
    if not (has_audit_columns and warehouse.trial_balance_by_origin.exists()):
        finance.upgrade_ledger(warehouse, run)


def _process_batches(
    warehouse: Warehouse,
    rows: DataFrame,
    batches: Sequence[Batch],
    run: Run,
    on_progress: finance.ProgressCallback | None,
) -> None:
    """Run one pass. If an interrupted pass already wrote the claims and journals, publish only the derived tables."""
    batch_ids = [batch.id for batch in batches]
    if not find_missing_batches(get_claim_target_tables(warehouse), batch_ids):
        finance.publish_journals(
            warehouse, warehouse.gl_detail.snapshot(), batches, run, on_progress
        )
        return

    close_periods(warehouse, batches[:1])
    batch_df = rows.filter(
        is_in("booking_date", [batch.booking_date for batch in batches])
    )
    raw_df = append_raw(warehouse, batch_df, batch_ids, run)
    candidate_policies = warehouse.clean(POLICY.extract).read(
        around=raw_df.select("policy_id")
    )
    policies = restrict(candidate_policies.filter(PASS_CONDITION), raw_df, "policy_id")
    parties = warehouse.dim_party.read(around=raw_df.select("party_id"))
    with staged(conform.judge(LATE_CLAIM, raw_df, {POLICY.name: policies})) as judged:
        valid_df = judged.filter(PASS_CONDITION)
        run_concurrently(
            warehouse.spark,
            lambda: finance.post_journals(
                warehouse, valid_df, batches, run, on_progress
            ),
            lambda: log_rule_results(warehouse, judged, batch_ids, run),
            lambda: quarantine_failures(warehouse, judged, batch_ids, run),
            lambda: upsert_claims(warehouse, valid_df, batch_ids, run),
            lambda: refresh_claims_book(warehouse, valid_df, parties, batch_ids, run),
        )


def append_raw(
    warehouse: Warehouse, rows: DataFrame, batch_ids: Sequence[str], run: Run
) -> DataFrame:
    """Land each batch once, append it to the raw claims, audit and gate the load, and return the stored rows."""
    extract = LATE_CLAIM.extract
    warehouse.landing.land_batches(extract.name, rows, BATCH_ID, batch_ids)
    landed_df = warehouse.landing.read_batches(
        extract.name, extract.schema, batch_ids
    ).withColumn("batch_id", F.expr(BATCH_ID))
    load = ingest.append(warehouse, CLAIM.extract, landed_df, batch_ids, run)
    ingest.log_and_gate(warehouse, ingest.audit([load]), batch_ids, run)
    return load.stored


def log_rule_results(
    warehouse: Warehouse, judged: DataFrame, batch_ids: Sequence[str], run: Run
) -> None:
    """Append each batch's rule results to the quality log."""
    counts_df = conform.count_validation_results({CLAIM: judged}, "batch_id")
    _append_new_batches(
        warehouse.quality_log,
        summarize_rule_results(counts_df, {CLAIM.name: CLAIM.rules}, by=["batch_id"]),
        batch_ids,
        run,
    )


def quarantine_failures(
    warehouse: Warehouse, judged: DataFrame, batch_ids: Sequence[str], run: Run
) -> None:
    """Append rows that fail a hard rule to the claim quarantine table."""
    _append_new_batches(
        warehouse.quarantine(CLAIM.extract), get_invalid_rows(judged), batch_ids, run
    )


def upsert_claims(
    warehouse: Warehouse, valid_df: DataFrame, batch_ids: Sequence[str], run: Run
) -> None:
    """Replace revised claims in the clean table and insert new ones."""
    _append_new_batches(warehouse.clean(CLAIM.extract), valid_df, batch_ids, run)


def refresh_claim_facts(
    warehouse: Warehouse,
    valid_df: DataFrame,
    parties: DataFrame,
    batch_ids: Sequence[str],
    run: Run,
) -> None:
    """Upsert facts for the affected claims. Batches contain no notices, so existing notice data is preserved."""
    existing_facts = restrict(
        warehouse.fact_claim.snapshot().read_base(around=valid_df.select("claim_id")),
        valid_df,
        "claim_id",
    )
    facts = claims.fact_claim(
        valid_df, existing_facts, restrict(parties, valid_df, "party_id")
    )
    _append_new_batches(
        warehouse.fact_claim,
        facts.withColumn("batch_id", F.expr(BATCH_ID)),
        batch_ids,
        run,
    )


def refresh_claims_book(
    warehouse: Warehouse,
    valid_df: DataFrame,
    parties: DataFrame,
    batch_ids: Sequence[str],
    run: Run,
) -> None:
    """Refresh the claim facts, then insert, update or delete the affected claims in the fraud triage table."""
    refresh_claim_facts(warehouse, valid_df, parties, batch_ids, run)
    missing_ids = warehouse.fraud_triage.snapshot().lacking(batch_ids)
    if missing_ids:
        changes = claims.build_triage_changes(
            warehouse.fact_claim.snapshot().read_parts(missing_ids)
        )
        warehouse.fraud_triage.put(run.stamp(changes), missing_ids)


def _append_new_batches(
    table: Table, rows: DataFrame, batch_ids: Sequence[str], run: Run
) -> None:
    """Append rows for batches not yet in the table, creating the table if needed."""
    snapshot = table.snapshot()
    missing_ids = snapshot.lacking(batch_ids)
    if missing_ids or not snapshot.number:
        snapshot.with_parts(
            run.stamp(filter_by_batch_ids(rows, missing_ids)), missing_ids
        ).publish()
