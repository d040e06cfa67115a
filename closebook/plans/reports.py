"""The seven standard reports.

Reports are defined in SQL so that one definition serves both as a DataFrame plan and as a view that is
re-resolved on every read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from closebook.functions.ratios import mean, mean_of_doubles, ratio
from closebook.functions.sql import Rows, sql
from closebook.plans.chart import EXPENSES, PREMIUM, sum_categories_sql
from closebook.plans.ledger import BOOKED, RESTATED

ACTUARIAL_SQL = f"""
    SELECT line_of_business, accident_year, earned_premium, incurred_losses, paid_losses, outstanding_reserves,
           claim_count, {ratio("incurred_losses", "earned_premium", 4)} AS loss_ratio
    FROM (SELECT line_of_business, accident_year, count(*) AS claim_count, sum(incurred_amount) AS incurred_losses,
                 sum(paid_amount) AS paid_losses, sum(reserve_amount) AS outstanding_reserves
          FROM $fact_claim GROUP BY ALL)
    LEFT JOIN (SELECT line_of_business, policy_year AS accident_year, sum(gross_written_premium) AS earned_premium
               FROM $fact_policy GROUP BY ALL) USING (line_of_business, accident_year)"""

RISK_AND_FRAUD_SQL = f"""
    SELECT line_of_business, region, triage_priority, count(*) AS flagged_claims,
           count_if(fraud_flag) AS fraud_flagged, count_if(litigation_flag) AS litigated,
           {mean_of_doubles("fraud_score", 3)} AS avg_fraud_score, sum(incurred_amount) AS incurred_at_risk
    FROM $fraud_triage GROUP BY ALL"""

POLICIES_SQL = f"""
    SELECT *, {ratio("net_premium", "gwp", 4)} AS retention_ratio
    FROM (SELECT line_of_business, region, policy_year, count(*) AS policies, count_if(is_inforce) AS inforce_policies,
                 sum(gross_written_premium) AS gwp, sum(net_premium) AS net_premium
          FROM $fact_policy GROUP BY ALL)"""

CLAIMS_SQL = f"""
    SELECT line_of_business, region, claim_status, severity_band, count(*) AS claims,
           sum(incurred_amount) AS incurred, sum(paid_amount) AS paid, sum(reserve_amount) AS reserves,
           {mean("report_lag_days", 1)} AS avg_report_lag_days
    FROM $fact_claim GROUP BY ALL"""

LATE_ARRIVALS_SQL = f"""
    SELECT batch_id, late_type, entry_type, gl_category, line_of_business, origin_period, posting_period, booking_date,
           count(DISTINCT claim_id) AS claims, sum(adjustment) AS adjustment,
           {mean("report_lag_days", 0)} AS avg_report_lag_days
    FROM $late_arrival_log GROUP BY ALL"""

_COST_RATIOS = {
    "loss_ratio": "losses_paid + reserves",
    "expense_ratio": "expenses",
    "combined_ratio": "losses_paid + reserves + expenses",
}


def _build_underwriting_result_sql(
    balances_table: str, period_column: str, *ratio_names: str
) -> str:
    return f"""
    SELECT *, premium_revenue - expenses - losses_paid - reserves AS underwriting_result,
           {", ".join(f"{ratio(_COST_RATIOS[name], 'premium_revenue', 4)} AS {name}" for name in ratio_names)}
    FROM (SELECT line_of_business, region, {period_column}, {PREMIUM} AS premium_revenue, {EXPENSES} AS expenses,
                 {sum_categories_sql("LOSS")} AS losses_paid, {sum_categories_sql("RESERVE")} AS reserves
          FROM {balances_table} GROUP BY ALL)"""


FINANCE_SQL = _build_underwriting_result_sql(
    "$trial_balance", BOOKED, "loss_ratio", "expense_ratio", "combined_ratio"
)
FINANCE_BY_ORIGIN_SQL = _build_underwriting_result_sql(
    "$trial_balance_by_origin", RESTATED, "loss_ratio", "combined_ratio"
)

VIEWS = {
    "actuarial_reporting": ACTUARIAL_SQL,
    "risk_fraud_reporting": RISK_AND_FRAUD_SQL,
    "policy_reporting": POLICIES_SQL,
    "claims_reporting": CLAIMS_SQL,
    "finance_reporting": FINANCE_SQL,
    "finance_reporting_by_origin": FINANCE_BY_ORIGIN_SQL,
    "late_arrival_summary": LATE_ARRIVALS_SQL,
}


def build_actuarial_report(fact_claim: DataFrame, fact_policy: DataFrame) -> DataFrame:
    """Compare losses by line of business and accident year with that year's written (not earned) premium."""
    return sql(ACTUARIAL_SQL, fact_claim=fact_claim, fact_policy=fact_policy)


def build_risk_and_fraud_report(fraud_triage: DataFrame) -> DataFrame:
    """Aggregate the fraud triage table by line of business, region and priority."""
    return sql(RISK_AND_FRAUD_SQL, fraud_triage=fraud_triage)


def policies(fact_policy: DataFrame) -> DataFrame:
    """Return policy counts, gross and net premium and retention by line of business, region and policy year."""
    return sql(POLICIES_SQL, fact_policy=fact_policy)


def claims(fact_claim: DataFrame) -> DataFrame:
    """Return claim counts, amounts and reporting lag by line of business, region, status and severity."""
    return sql(CLAIMS_SQL, fact_claim=fact_claim)


def finance(trial_balance: DataFrame) -> DataFrame:
    """Return the underwriting result and ratios as booked, by posting period."""
    return sql(FINANCE_SQL, trial_balance=trial_balance)


def build_finance_by_origin_report(trial_balance_by_origin: DataFrame) -> DataFrame:
    """Return the underwriting result and ratios with each journal restated to its origin period."""
    return sql(FINANCE_BY_ORIGIN_SQL, trial_balance_by_origin=trial_balance_by_origin)


def build_late_arrivals_report(late_arrival_log: Rows) -> Rows:
    """Summarize each batch's adjustments with their origin and posting periods."""
    return sql(LATE_ARRIVALS_SQL, late_arrival_log=late_arrival_log)
