"""Queries that run the late-claims job end to end or one step at a time."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from closebook.functions.sql import sql
from closebook.jobs import finance, late_claims, products
from closebook.jobs.batch_status import batch_inventory
from closebook.jobs.quality import publish_clean_tables
from closebook.plans import claims, journals, ledger, master_data, policies
from closebook.plans.batches import tag_as_base_load, list_batches, closed_through
from closebook.plans.book import Book
from closebook.plans.entities import CLAIM, LATE_CLAIM, PARTY, POLICY, POLICY_FEE
from closebook.run import Run, drop_run_metadata
from closebook.session import run_concurrently
from closebook.sources.scratch import materialize
from closebook.sources.table import Table
from closebook.sources.warehouse import Warehouse


def _create_base_warehouse(book: Book) -> Warehouse:
    """Create a temporary warehouse with the base load tables that late batches read or update."""
    warehouse = Warehouse.temporary(book.spark)
    run = Run.start()
    parties, *_ = run_concurrently(
        book.spark,
        lambda: warehouse.dim_party.replace(
            run.stamp(master_data.dim_party(book.clean(PARTY)))
        ),
        lambda: publish_clean_tables(
            warehouse, {entity: book.raw(entity) for entity in (POLICY, CLAIM)}, run
        ),
        lambda: _store_raw_claims(book, warehouse, run),
    )
    clean_policies, clean_claims = (
        warehouse.clean(entity.extract).read() for entity in (POLICY, CLAIM)
    )

    def build_ledger_lines() -> DataFrame:
        fees = policies.fact_policy_fee(book.clean(POLICY_FEE), clean_policies)
        return ledger.base_ledger(clean_policies, fees, clean_claims)

    def build_claim_facts() -> DataFrame:
        return claims.fact_claim(clean_claims, book.first_notices, parties)

    run_concurrently(
        book.spark,
        lambda: finance.publish_ledger(warehouse, build_ledger_lines(), run),
        lambda: products.publish_claims_book(warehouse, build_claim_facts(), run),
    )
    return warehouse


def _store_raw_claims(book: Book, warehouse: Warehouse, run: Run) -> None:
    warehouse.raw(CLAIM.extract).replace(run.stamp(tag_as_base_load(book.raw(CLAIM))))


def late_claims_run(spark: SparkSession, folder: str) -> DataFrame:
    """Post every late batch on top of the base load and return the late-arrival log."""
    book = Book(spark, folder)
    warehouse, batches = run_concurrently(
        spark, lambda: _create_base_warehouse(book), lambda: book.batches
    )
    late_claims.run_late_batches(warehouse, book.raw(LATE_CLAIM), batches, Run.start())
    return drop_run_metadata(warehouse.late_arrival_log.read())


class _SimulatedCrash(Exception):
    """Injected into a run to simulate a node failure."""


def late_restart_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a crash between the last batch's ledger and log writes, resume it, then replay all batches.

    Returns the batch inventory of the stored tables and the number of ledger lines added by the replay.
    """
    book = Book(spark, folder)
    warehouse = _create_base_warehouse(book)
    raw_df = book.raw(LATE_CLAIM)
    last_batch = book.batches[-1:]

    def crash_after_ledger_write(published_table: Table) -> None:
        if published_table is warehouse.gl_detail:
            raise _SimulatedCrash

    late_claims.run_late_batches(warehouse, raw_df, book.batches[:-1], Run.start())
    with suppress(_SimulatedCrash):
        late_claims.run_late_batches(
            warehouse, raw_df, last_batch, Run.start(), crash_after_ledger_write
        )
    restarted_warehouse = Warehouse(spark, warehouse.root)
    late_claims.run_late_batches(restarted_warehouse, raw_df, last_batch, Run.start())
    ledger_before_replay = restarted_warehouse.gl_detail.read()
    late_claims.run_late_batches(restarted_warehouse, raw_df, book.batches, Run.start())
    return sql(
        """SELECT inventory.*, ledger_lines - coalesce(lines_before, 0) AS replay_lines
        FROM $inventory inventory
        LEFT JOIN (SELECT batch_id, count(*) AS lines_before FROM $before GROUP BY batch_id) USING (batch_id)""",
        inventory=batch_inventory(restarted_warehouse),
        before=ledger_before_replay,
    )


def late_batch_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append each late batch to the raw claim table and return its audit record with the cumulative row count."""
    book = Book(spark, folder)
    warehouse = Warehouse.temporary(spark)
    run = Run.start()
    _, batch_ids = run_concurrently(
        spark, lambda: _store_raw_claims(book, warehouse, run), lambda: book.batch_ids
    )
    late_claims.append_raw(warehouse, book.raw(LATE_CLAIM), batch_ids, run)
    return sql(
        """SELECT batch_id, booking_date, source_row_count, target_row_count, source_control_total,
               target_control_total, status, raw_rows_after
        FROM $audit
        JOIN (SELECT batch_id, booking_date, sum(count(*)) OVER (ORDER BY booking_date NULLS FIRST) AS raw_rows_after
              FROM $raw GROUP BY batch_id, booking_date) USING (batch_id)""",
        audit=warehouse.audit_log.read(),
        raw=warehouse.raw(CLAIM.extract).read(),
    )


def late_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Append late rows that fail a hard quality rule to the claim quarantine and return them by batch."""
    book = Book(spark, folder)
    warehouse = Warehouse.temporary(spark)
    late_claims.quarantine_failures(
        warehouse, book.judged(LATE_CLAIM), book.batch_ids, Run.start()
    )
    quarantined_df = (
        warehouse.quarantine(CLAIM.extract).snapshot().read_parts(book.batch_ids)
    )
    return quarantined_df.select(
        "batch_id",
        "claim_id",
        "policy_id",
        "extract_ts",
        "incurred_amount",
        "failed_rules",
    )


def late_claim_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the late batches into the clean claim table and return the full table."""
    book = Book(spark, folder)
    warehouse = Warehouse.temporary(spark)
    run = Run.start()
    table = warehouse.clean(CLAIM.extract)
    valid_df, batch_ids, _ = run_concurrently(
        spark,
        lambda: book.clean(LATE_CLAIM),
        lambda: book.batch_ids,
        lambda: table.replace(run.stamp(book.clean(CLAIM))),
    )
    late_claims.upsert_claims(warehouse, valid_df, batch_ids, run)
    return drop_run_metadata(table.read()).drop("batch_id")


def late_fact_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh the claim fact table for claims in the late batches and return the full table."""
    book = Book(spark, folder)
    warehouse = Warehouse.temporary(spark)
    run = Run.start()
    valid_df, batch_ids, _ = run_concurrently(
        spark,
        lambda: materialize(book.clean(LATE_CLAIM)),
        lambda: book.batch_ids,
        lambda: warehouse.fact_claim.replace(run.stamp(book.fact_claim)),
    )
    late_claims.refresh_claim_facts(
        warehouse, valid_df, book.clean(PARTY), batch_ids, run
    )
    return drop_run_metadata(warehouse.fact_claim.read()).drop("batch_id")


def late_triage_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh and return the fraud triage table. Late batches may add, reprioritize or remove claims."""
    book = Book(spark, folder)
    warehouse = Warehouse.temporary(spark)
    run = Run.start()
    valid_df, batch_ids, _ = run_concurrently(
        spark,
        lambda: materialize(book.clean(LATE_CLAIM)),
        lambda: book.batch_ids,
        lambda: products.publish_claims_book(warehouse, book.fact_claim, run),
    )
    late_claims.refresh_claims_book(
        warehouse, valid_df, book.clean(PARTY), batch_ids, run
    )
    return drop_run_metadata(warehouse.fraud_triage.read()).drop("batch_id")


def late_required_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return required claim account positions for each batch's valid rows, before netting against the ledger."""
    return journals.calculate_required_positions(
        Book(spark, folder).clean(LATE_CLAIM), "batch_id"
    )


def late_delayed_close(
    spark: SparkSession, folder: str, close_lag: int = 4
) -> DataFrame:
    """Return the late-arrival log with periods closed only through ``close_lag`` months before each batch's month."""
    book = Book(spark, folder)
    batches = list_batches(book.raw(LATE_CLAIM), close_lag)
    adjustments = journals.adjustment_journals(
        book.clean(LATE_CLAIM), book.revised_claim_lines, closed_through(batches)
    )
    return journals.arrival_log(adjustments)
