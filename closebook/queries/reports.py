"""Queries for the standard reports and their views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebook.jobs import finance, late_claims, products
from closebook.jobs.views import register_report_views
from closebook.operators.layout import create_literal_df
from closebook.plans import claims, policies, reports
from closebook.plans.book import Book
from closebook.plans.entities import CLAIM, LATE_CLAIM, PARTY, POLICY
from closebook.plans.ledger import BOOKED, RESTATED
from closebook.run import Run
from closebook.session import map_concurrently, run_concurrently
from closebook.sources.scratch import materialize
from closebook.sources.warehouse import Warehouse


def actuarial_reporting(spark: SparkSession, folder: str) -> DataFrame:
    """Compare base-load losses by line of business and accident year with that year's written premium."""
    book = Book(spark, folder)
    return reports.build_actuarial_report(
        claims.classify_claims(book.clean(CLAIM)),
        policies.classify_policies(book.clean(POLICY)),
    )


def risk_fraud_reporting(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the base-load fraud triage list by line of business, region and priority."""
    return reports.build_risk_and_fraud_report(
        claims.prioritize_claims(Book(spark, folder).clean(CLAIM))
    )


def policy_reporting(spark: SparkSession, folder: str) -> DataFrame:
    """Return policy counts, gross and net premium and retention by line of business, region and policy year."""
    return reports.policies(
        policies.classify_policies(Book(spark, folder).clean(POLICY))
    )


def claims_reporting(spark: SparkSession, folder: str) -> DataFrame:
    """Return base-load claim counts, amounts and report lag by line of business, region, status and severity."""
    return reports.claims(claims.classify_claims(Book(spark, folder).clean(CLAIM)))


def finance_reporting(spark: SparkSession, folder: str) -> DataFrame:
    """Return the booked underwriting result and ratios by line, region and period after all late batches."""
    return reports.finance(Book(spark, folder).balances(BOOKED))


def finance_reporting_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Return the restated underwriting result and ratios by line, region and origin period."""
    return reports.build_finance_by_origin_report(
        Book(spark, folder).balances(RESTATED)
    )


def late_arrival_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the changes in each late batch, with their origin and posting periods."""
    return reports.build_late_arrivals_report(Book(spark, folder).arrival_log)


def reporting_views_run(spark: SparkSession, folder: str) -> DataFrame:
    """Register the report views once and return their row counts before and after the late batches."""
    book = Book(spark, folder)
    warehouse = Warehouse.temporary(spark)
    run = Run.start()
    late_claims_df, batches, *_ = run_concurrently(
        spark,
        lambda: materialize(book.clean(LATE_CLAIM)),
        lambda: book.batches,
        lambda: warehouse.fact_policy.replace(run.stamp(book.fact_policy)),
        lambda: products.publish_claims_book(warehouse, book.fact_claim, run),
        lambda: finance.publish_ledger(warehouse, book.base_ledger, run),
    )
    views = register_report_views(warehouse)

    def count_view_rows() -> list[int]:
        return map_concurrently(spark, views, lambda view: spark.table(view).count())

    counts_before = count_view_rows()
    if batches:
        run_concurrently(
            spark,
            lambda: late_claims.refresh_claims_book(
                warehouse, late_claims_df, book.clean(PARTY), book.batch_ids, run
            ),
            lambda: finance.post_journals(warehouse, late_claims_df, batches, run),
        )
    schema = {"view_name": "string", "rows_before": "bigint", "rows_after": "bigint"}
    view_counts = zip(views, counts_before, count_view_rows(), strict=True)
    return create_literal_df(
        spark, [dict(zip(schema, row, strict=True)) for row in view_counts], schema
    )
