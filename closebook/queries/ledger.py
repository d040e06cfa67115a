"""Queries for the general ledger, trial balances, accounting periods and ledger versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebook.jobs import finance
from closebook.jobs.base_load import run_base_load
from closebook.jobs.periods import (
    close_periods,
    stage_period_tables,
    register_periods,
    log_period_status,
)
from closebook.plans import currency, journals, ledger, periods
from closebook.plans.book import Book
from closebook.plans.entities import LATE_CLAIM, TREATY
from closebook.plans.ledger import BOOKED, RESTATED
from closebook.queries.controls import create_landed_warehouse
from closebook.run import Run, drop_run_metadata
from closebook.session import run_concurrently
from closebook.sources.schemas import read_exchange_rates
from closebook.sources.scratch import materialize
from closebook.sources.table import Snapshot
from closebook.sources.warehouse import Warehouse


def finance_full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the base extracts, run the base load end to end, and return the finance report."""
    return run_base_load(create_landed_warehouse(spark, folder))


def gl_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the base ledger, with one line per premium, fee, paid loss and reserve."""
    return Book(spark, folder).base_ledger.select(*ledger.LINE_COLUMNS)


def ledger_run(spark: SparkSession, folder: str) -> DataFrame:
    """Post the base load, publish the finance tables, and return the booked trial balance."""
    book = Book(spark, folder)
    warehouse = Warehouse.temporary(spark)
    finance.publish_finance(
        warehouse, book.base_ledger, book.clean(TREATY), Run.start()
    )
    return drop_run_metadata(warehouse.trial_balance.read())


def _create_posted_warehouse(book: Book) -> Warehouse:
    """Create a temporary warehouse with the base load and all late batches posted to its ledger."""
    warehouse = Warehouse.temporary(book.spark)
    run = Run.start()
    _, late_claims_df, batches = run_concurrently(
        book.spark,
        lambda: warehouse.gl_detail.replace(run.stamp(book.base_ledger)),
        lambda: materialize(book.clean(LATE_CLAIM)),
        lambda: book.batches,
    )
    finance.draft_journals(warehouse, late_claims_df, batches, run).publish()
    return warehouse


def late_ledger_post(spark: SparkSession, folder: str) -> DataFrame:
    """Append the journals of all late batches to the ledger table and return the full ledger."""
    ledger_df = _create_posted_warehouse(Book(spark, folder)).gl_detail.read()
    return ledger_df.select(*ledger.LINE_COLUMNS, "late_arrival", "batch_id")


def ledger_as_of(
    spark: SparkSession, folder: str, version: int | None = None
) -> DataFrame:
    """Return balances by account and period as of a ledger version, by default the one before the last batch."""
    book = Book(spark, folder)
    warehouse = _create_posted_warehouse(book)
    target_version = max(len(book.batches) - 1, 0) if version is None else version
    return ledger.summarize_account_periods(
        finance.ledger_as_of(warehouse, target_version)
    )


def ledger_daybook(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily postings with their period, its open or closed status, and the running balance per account."""
    book = Book(spark, folder)
    warehouse = _create_posted_warehouse(book)
    ledger_df = warehouse.gl_detail.read()
    for snapshot in stage_period_tables(
        warehouse, periods.get_periods(ledger_df), book.batches
    ):
        snapshot.publish()
    return ledger.build_daybook(ledger_df, warehouse.period_register.read())


def ledger_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger version history, with the lines and claim cost added by each version."""
    book = Book(spark, folder)
    return ledger.build_version_history(book.balances("batch_id"), book.batch_ids)


def _stage_refreshed_balances(
    book: Book, warehouse: Warehouse, period_column: str, run: Run
) -> Snapshot:
    """Publish the base trial balance, then stage an incremental refresh from the journals of all batches."""
    _, journals_df, batch_ids = run_concurrently(
        book.spark,
        lambda: finance.publish_trial_balance(
            warehouse, book.base_ledger, period_column, run
        ),
        lambda: materialize(book.journals),
        lambda: book.batch_ids,
    )
    return finance.stage_trial_balance(
        warehouse, journals_df, period_column, batch_ids, run
    )


def trial_balance_booked(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh and return the booked trial balance, overwriting only the posting periods affected by batches."""
    snapshot = _stage_refreshed_balances(
        Book(spark, folder), Warehouse.temporary(spark), BOOKED, Run.start()
    )
    return drop_run_metadata(snapshot.publish().read()).drop("batch_id")


def trial_balance_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh and return the restated trial balance, overwriting only the origin periods affected by batches."""
    snapshot = _stage_refreshed_balances(
        Book(spark, folder), Warehouse.temporary(spark), RESTATED, Run.start()
    )
    return drop_run_metadata(snapshot.publish().read()).drop("batch_id")


def trial_balance_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the booked trial balance by currency after all batches, ready for currency conversion."""
    return ledger.roll_up_balances(
        Book(spark, folder).balances(BOOKED, "currency"), BOOKED, "currency"
    )


def trial_balance_in_dollars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the booked trial balance by currency, converted to USD at monthly exchange rates."""
    rates_df = currency.get_monthly_rates(read_exchange_rates(spark, folder))
    return currency.convert_to_usd(trial_balance_by_currency(spark, folder), rates_df)


def closed_period_control(spark: SparkSession, folder: str) -> DataFrame:
    """Verify that no late batch changed a booked balance in a closed period; raise if one did."""
    book = Book(spark, folder)
    warehouse = Warehouse.temporary(spark)
    run = Run.start()
    booked_snapshot = _stage_refreshed_balances(book, warehouse, BOOKED, run)
    return drop_run_metadata(
        finance.check_closed_periods(warehouse, booked_snapshot, book.batches, run)
    )


def period_close(spark: SparkSession, folder: str) -> DataFrame:
    """Update the period register for the base load and all batches, and return it."""
    book = Book(spark, folder)
    warehouse = Warehouse.temporary(spark)
    adjusted_periods_df, batches, _ = run_concurrently(
        spark,
        lambda: materialize(periods.get_periods(book.journals).distinct()),
        lambda: book.batches,
        lambda: register_periods(warehouse, book.base_ledger.select(BOOKED)),
    )
    close_periods(warehouse, batches)
    register_periods(warehouse, adjusted_periods_df)
    log_period_status(warehouse)
    return warehouse.period_register.read().select(
        "posting_period", "status", "closed_on"
    )


def period_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and range of open and closed periods after all batches."""
    book = Book(spark, folder)
    return periods.summarize_period_status(
        periods.build_period_register(book.ledger, book.batches)
    )


def claim_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each claim's booked position by account and origin period after all batches."""
    return journals.calculate_booked_positions(Book(spark, folder).claim_lines)
