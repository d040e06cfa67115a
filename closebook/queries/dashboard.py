"""Finance dashboard datasets, with all late batches applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebook.operators.layout import union_all
from closebook.plans import dashboard, periods
from closebook.plans.book import Book
from closebook.plans.ledger import BOOKED, RESTATED
from closebook.session import run_concurrently
from closebook.sources.scratch import materialize


def _build_trial_balances(book: Book) -> tuple[DataFrame, DataFrame]:
    """Materialize balances by posting and origin period so the booked and restated views share one scan."""
    balances = materialize(book.balances(BOOKED, RESTATED))
    return balances, balances


def dashboard_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Return portfolio-wide premium, claims cost, expenses, underwriting result, and loss and combined ratios."""
    return dashboard.get_headline_metrics(Book(spark, folder).balances())


def dashboard_ratio_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return booked and restated monthly loss and combined ratios for the ledger's last three years."""
    return dashboard.get_ratio_trend(*_build_trial_balances(Book(spark, folder)))


def dashboard_line_result(spark: SparkSession, folder: str) -> DataFrame:
    """Return premium, claims cost, underwriting result and combined ratio per line of business."""
    return dashboard.get_results_by_line(Book(spark, folder).balances())


def dashboard_category_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return booked balances by month and category for the ledger's last two years."""
    return dashboard.get_category_balances(
        materialize(Book(spark, folder).balances(BOOKED))
    )


def dashboard_account_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the balance and posting count for each account."""
    return dashboard.get_account_balances(Book(spark, folder).balances())


def dashboard_late_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Return KPIs for late claims and period close status."""
    book = Book(spark, folder)
    arrival_log, base_periods, batches = run_concurrently(
        spark,
        lambda: materialize(book.arrival_log),
        lambda: materialize(book.base_ledger.select(BOOKED).distinct()),
        lambda: book.batches,
    )
    return dashboard.get_late_claim_metrics(
        arrival_log,
        periods.build_period_register(union_all([base_periods, arrival_log]), batches),
    )


def dashboard_late_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Return late adjustments by origin period and entry type."""
    return dashboard.get_adjustments_by_origin(Book(spark, folder).arrival_log)


def dashboard_late_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return late adjustments and claim counts by type (new or developed) and category (paid loss or reserve)."""
    return dashboard.get_adjustments_by_type(Book(spark, folder).arrival_log)


def dashboard_top_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 months with the largest difference between booked and restated loss ratios."""
    return dashboard.get_top_restatements(*_build_trial_balances(Book(spark, folder)))
