"""Audit reconciliations and management analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebook.operators.layout import union_all
from closebook.plans import analysis, audits, conform, master_data, policies
from closebook.plans.book import Book
from closebook.plans.chart import SUBLEDGERS, Subledger
from closebook.plans.entities import CLAIM, ENTITIES, PARTY, PLAN, POLICY, PRODUCER
from closebook.plans.ledger import BOOKED, RESTATED


def late_journal_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each late batch's claims, journal lines and amounts by entry type and late-arrival type."""
    return audits.summarize_journals(Book(spark, folder).arrival_log)


def claim_ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile current required claim positions with booked amounts by account and origin period."""
    book = Book(spark, folder)
    return audits.reconcile_claims(book.current_claims, book.claim_lines)


def restatement_before_after(spark: SparkSession, folder: str) -> DataFrame:
    """Return each late batch's impact on the booked and restated losses and ratios of affected periods."""
    return audits.calculate_batch_impact(
        Book(spark, folder).balances(BOOKED, RESTATED, "batch_id")
    )


def period_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Return booked and restated losses, loss ratio and combined ratio per period after all batches."""
    return audits.period_ratios(Book(spark, folder).balances(BOOKED, RESTATED))


def control_total_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile raw amounts to the ledger as superseded, quarantined, not posted or posted."""
    book = Book(spark, folder)

    def build_bridge(subledger: Subledger) -> DataFrame:
        entity = ENTITIES[subledger.entity]
        return audits.build_control_total_bridge(
            subledger,
            conform.convert_columns(entity, book.raw(entity)),
            book.judged(entity),
        )

    return union_all(map(build_bridge, SUBLEDGERS))


def ledger_source_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each booked balance by source extract."""
    return audits.summarize_by_source(Book(spark, folder).ledger)


def producer_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Return the underwriting result per broker or agent, including late claims."""
    book = Book(spark, folder)
    return analysis.producer_profitability(
        book.ledger, book.current_claims, book.clean(POLICY), book.clean(PRODUCER)
    )


def kyc_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Return in-force premium and open claims for parties that are high-risk or need a compliance review."""
    book = Book(spark, folder)
    profiles = master_data.build_kyc_profile(book.clean(PARTY))
    return analysis.kyc_exposure(
        profiles, policies.classify_policies(book.clean(POLICY)), book.clean(CLAIM)
    )


def plan_versus_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Compare planned premium, losses and expenses with the booked ledger by line of business and period."""
    book = Book(spark, folder)
    return analysis.plan_versus_actual(book.clean(PLAN), book.balances(BOOKED))


def loss_emergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return loss emergence by accident year and reporting year, including late-reported claims."""
    return analysis.loss_emergence(Book(spark, folder).current_claims)


def claim_lag_severity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate percentiles of reporting lag and claim severity per line of business."""
    return analysis.estimate_lag_and_severity_quantiles(
        Book(spark, folder).current_claims
    )


def ledger_distinct_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of policies and claims by line of business and posting year."""
    return analysis.estimate_distinct_references(Book(spark, folder).ledger)
