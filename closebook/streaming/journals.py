"""Streaming job that posts adjustment journals as late claim files land.

Files may split a batch or arrive out of order, so an increment cannot be treated as a batch. Instead,
each claim in the increment is recomputed from all of its rows so far, and the delta is posted.
A warehouse loads late claims from either this stream or the batch job; mixing the two is rejected.

The ledger stores each posting as a separate version, so lookups would scan a growing number of files.
The stream reads its previous journals from an index instead: a copy that is compacted by claim.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closebook.jobs.batch_status import require_no_batch_postings
from closebook.jobs.finance import draft_journals, publish_journals
from closebook.jobs.periods import close_periods, read_closings
from closebook.operators.joins import restrict
from closebook.operators.layout import union_all
from closebook.operators.merge import DELETE_FLAG
from closebook.operators.rules import PASS_CONDITION, get_valid_rows
from closebook.operators.versions import first_per_key
from closebook.plans import conform, journals
from closebook.plans.batches import Batch, list_batches
from closebook.plans.chart import CLAIMS
from closebook.plans.entities import CLAIM, LATE_CLAIM
from closebook.run import Run
from closebook.session import run_concurrently
from closebook.sources.scratch import staged
from closebook.sources.warehouse import Warehouse, require_tables
from closebook.streaming.feed import (
    Feed,
    compact_if_due,
    start_stream,
    read_before_increment,
)
from closebook.streaming.ingest import append_increment


def start_late_journals(
    warehouse: Warehouse, feed: Feed, parents: conform.Parents, run: Run
) -> StreamingQuery:
    """Post to the stored ledger, log and trial balances, and quarantine rows that fail a hard rule.

    Journals use the latest booking date seen so far, so none is posted to a closed period.
    """
    require_tables(
        warehouse.gl_detail, warehouse.trial_balance, warehouse.trial_balance_by_origin
    )
    require_no_batch_postings(warehouse)
    _backfill_journal_index(warehouse)
    late_extract = LATE_CLAIM.extract

    def process_increment(df: DataFrame, increment_id: str) -> None:
        incoming_df, latest_batch = run_concurrently(
            warehouse.spark,
            lambda: append_increment(warehouse, late_extract, df, increment_id, run),
            lambda: _close_periods_for_rows(warehouse, df),
        )
        if latest_batch is None:
            return
        stored_df = read_before_increment(
            warehouse.raw(late_extract), increment_id, incoming_df.select("claim_id")
        )
        previous_df = conform.get_latest_records(
            LATE_CLAIM, restrict(stored_df, incoming_df, "claim_id")
        )
        with staged(
            conform.judge(LATE_CLAIM, incoming_df.unionByName(previous_df), parents)
        ) as validated_df:
            quarantine_changes_df = run.stamp(
                validated_df.withColumn(DELETE_FLAG, F.expr(PASS_CONDITION))
            )
            run_concurrently(
                warehouse.spark,
                lambda: _post_increment(
                    warehouse,
                    validated_df,
                    replace(latest_batch, increment=increment_id),
                    run,
                ),
                lambda: warehouse.quarantine(CLAIM.extract).put(
                    quarantine_changes_df, [increment_id]
                ),
            )

    return start_stream(
        warehouse, "late_journals", late_extract, feed, process_increment
    )


def _backfill_journal_index(warehouse: Warehouse) -> None:
    """Copy missing postings from the ledger into the journal index."""
    ledger_snapshot = warehouse.gl_detail.snapshot()
    warehouse.journal_index.create(ledger_snapshot.columns)
    missing_parts = warehouse.journal_index.snapshot().lacking(ledger_snapshot.parts)
    if missing_parts:
        warehouse.journal_index.put(
            ledger_snapshot.read_parts(missing_parts), missing_parts
        )


def _close_periods_for_rows(warehouse: Warehouse, df: DataFrame) -> Batch | None:
    """Close periods for booking dates after the latest one seen, and return the latest batch, if any."""
    latest_batch = max(
        (closing.batch for closing in read_closings(warehouse)), default=None
    )
    new_batches = [
        batch
        for batch in list_batches(df)
        if latest_batch is None or batch.booking_date > latest_batch.booking_date
    ]
    if new_batches:
        close_periods(warehouse, new_batches)
    return max(new_batches, default=latest_batch)


def _post_increment(
    warehouse: Warehouse, validated_df: DataFrame, batch: Batch, run: Run
) -> None:
    """Post one increment, with a single scan of the base ledger and index partitions containing its claims."""
    for balance_table in (warehouse.trial_balance, warehouse.trial_balance_by_origin):
        compact_if_due(balance_table, batch.id)
    batch_columns = {
        "batch_id": F.lit(batch.id),
        "booking_date": F.lit(batch.booking_date),
    }
    claim_ids_df = validated_df.select("claim_id")
    originals_df = warehouse.gl_detail.snapshot().read_base(claim_ids_df)
    adjustments_df = read_before_increment(
        warehouse.journal_index, batch.id, claim_ids_df
    )
    with staged(
        journals.claim_lines(union_all([originals_df, adjustments_df]), validated_df)
    ) as posted_df:
        lines_df = draft_journals(
            warehouse,
            _get_target_states(get_valid_rows(validated_df), posted_df).withColumns(
                batch_columns
            ),
            [batch],
            run,
            posted_df,
        )
    publish_journals(warehouse, lines_df, [batch], run)
    _backfill_journal_index(warehouse)


def _get_target_states(valid_df: DataFrame, posted_df: DataFrame) -> DataFrame:
    """Return each claim's state from its latest valid batch, falling back to its base load posting.

    The fallback is needed when an invalid version supersedes the only valid one after it was posted.
    """
    agg_exprs = {}
    for posting in CLAIMS.postings:
        original_filter = f"FILTER (WHERE entry_type = 'ORIGINAL' AND account_code = {posting.account})"
        agg_exprs |= {
            posting.amount: f"max(amount) {original_filter}",
            posting.date: f"max(posting_date) {original_filter}",
        }
    for column in (
        "line_of_business",
        "region",
        "currency",
        "source_system",
        "extract_ts",
    ):
        agg_exprs[column] = (
            f"min_by({column}, struct(batch_id, account_code, origin_period))"
        )
    originals_df = posted_df.groupBy("claim_id").agg(
        *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
    )
    return first_per_key(
        union_all([valid_df, originals_df]), "claim_id", "booking_date DESC NULLS LAST"
    )
