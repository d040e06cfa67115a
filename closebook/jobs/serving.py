"""Build dashboard, audit and analysis datasets from warehouse tables, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from closebook.functions.sql import Rows, sql
from closebook.jobs.batch_status import batch_inventory
from closebook.jobs.finance import ledger_history
from closebook.plans import (
    actuarial,
    analysis,
    audits,
    conform,
    dashboard,
    journals,
    ledger,
    periods,
    reports,
)
from closebook.plans.ledger import BOOKED, RESTATED
from closebook.sources.schemas import PLAN, TREATY
from closebook.sources.table import Table
from closebook.sources.warehouse import Warehouse


def dashboard_data(
    warehouse: Warehouse, read: Callable[[Table], Rows] = Table.read
) -> dict[str, Rows]:
    """Return the finance dashboard datasets, or their SQL if ``read`` is ``Table.expose``. None scans the ledger."""
    booked = read(warehouse.trial_balance)
    restated = read(warehouse.trial_balance_by_origin)
    late_arrivals = read(warehouse.late_arrival_log)
    register = read(warehouse.period_register)
    ceded = read(warehouse.reinsurance_ceded)
    return {
        "dashboard_kpi": dashboard.get_headline_metrics(booked),
        "dashboard_ratio_trend": dashboard.get_ratio_trend(booked, restated),
        "dashboard_line_result": dashboard.get_results_by_line(booked),
        "dashboard_category_balances": dashboard.get_category_balances(booked),
        "dashboard_account_balances": dashboard.get_account_balances(booked),
        "dashboard_reinsurance": sql(
            "SELECT * EXCEPT (run_id, published_at) FROM $ceded", ceded=ceded
        ),
        "dashboard_late_kpi": dashboard.get_late_claim_metrics(late_arrivals, register),
        "dashboard_late_by_origin": dashboard.get_adjustments_by_origin(late_arrivals),
        "dashboard_late_by_type": dashboard.get_adjustments_by_type(late_arrivals),
        "dashboard_late_detail": reports.build_late_arrivals_report(late_arrivals),
        "dashboard_top_restatements": dashboard.get_top_restatements(booked, restated),
        "dashboard_periods": sql("SELECT * FROM $register", register=register),
    }


def audit_data(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the audit and reconciliation datasets."""
    ledger_lines = warehouse.gl_detail.read()
    claims = warehouse.fact_claim.read()
    balances = ledger.trial_balance(ledger_lines, BOOKED, RESTATED, "batch_id")
    return {
        "batch_inventory": batch_inventory(warehouse),
        "claim_ledger_reconciliation": audits.reconcile_claims(
            claims, journals.claim_lines(ledger_lines)
        ),
        "late_journal_summary": audits.summarize_journals(
            warehouse.late_arrival_log.read()
        ),
        "latest_rule_results": conform.get_latest_results(warehouse.quality_log.read()),
        "ledger_daybook": ledger.build_daybook(
            ledger_lines, warehouse.period_register.read()
        ),
        "ledger_history": ledger_history(warehouse),
        "ledger_source_trace": audits.summarize_by_source(ledger_lines),
        "period_ratios": audits.period_ratios(balances),
        "period_status": periods.summarize_period_status(
            warehouse.period_register.read()
        ),
        "restatement_before_after": audits.calculate_batch_impact(balances),
    }


def analysis_data(
    warehouse: Warehouse, profiles: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Return the management and actuarial datasets. For a restricted user, pass the KYC ``profiles`` they may see."""
    profiles = warehouse.party_kyc_profile.read() if profiles is None else profiles
    ledger_lines = warehouse.gl_detail.read()
    claims = warehouse.fact_claim.read()
    policies = warehouse.fact_policy.read()
    producers = warehouse.dim_producer.read()
    plan = warehouse.clean(PLAN).read()
    return {
        "claim_lag_severity_quantiles": analysis.estimate_lag_and_severity_quantiles(
            claims
        ),
        "earned_premium": actuarial.aggregate_earned_premium(
            actuarial.earning_schedule(policies)
        ),
        "ibnr_reserve_estimate": actuarial.project_chain_ladder(
            analysis.loss_emergence(claims)
        ),
        "kyc_exposure": analysis.kyc_exposure(profiles, policies, claims),
        "ledger_distinct_estimate": analysis.estimate_distinct_references(ledger_lines),
        "loss_emergence": analysis.loss_emergence(claims),
        "plan_versus_actual": analysis.plan_versus_actual(
            plan, warehouse.trial_balance.read()
        ),
        "producer_profitability": analysis.producer_profitability(
            ledger_lines, claims, policies, producers
        ),
        "reinsurance_recoveries": actuarial.calculate_treaty_recoveries(
            warehouse.clean(TREATY).read(), claims
        ),
    }
