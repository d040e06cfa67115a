"""Management and actuarial analyses built on the claims and the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.ratios import ratio
from closebook.functions.sql import is_in, recode, sql
from closebook.plans.chart import CLAIMS_COST, EXPENSES, PREMIUM
from closebook.plans.claims import IS_OPEN, LATE_REPORTED, NEEDS_TRIAGE

# Maps each ledger category to the plan metric it is compared against.
PLAN_METRICS = {
    "REVENUE": "GWP",
    "LOSS": "LOSS",
    "RESERVE": "LOSS",
    "EXPENSE": "EXPENSE",
}

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 10_000
"""Approximate quantiles have a relative rank error of at most ``1 / QUANTILE_ACCURACY``."""

SKETCH_BITS = 14
"""HyperLogLog distinct counts use 2**14 registers, for a standard error of about 0.8 percent."""


def producer_profitability(
    lines: DataFrame, claims: DataFrame, policies: DataFrame, producers: DataFrame
) -> DataFrame:
    """Calculate the underwriting result per producer. Claims are attributed to their current policy.

    Amounts are pre-aggregated by policy and then by producer before each join, which avoids join skew
    from a policy with many claims or a dominant broker.
    """
    return sql(
        f"""WITH of_policies AS (
            SELECT source_ref AS policy_id, gl_category, amount FROM $lines WHERE ref_type = 'POLICY'
            UNION ALL
            SELECT policy_id, gl_category, amount
            FROM $lines LEFT JOIN $claims ON source_ref = claim_id WHERE ref_type = 'CLAIM'),
        per_policy AS (
            SELECT policy_id, gl_category, sum(amount) AS balance FROM of_policies GROUP BY policy_id, gl_category),
        per_producer AS (
            SELECT producer_id, {PREMIUM} AS premium, {EXPENSES} AS expenses, {CLAIMS_COST} AS claims_cost
            FROM per_policy LEFT JOIN $policies USING (policy_id) GROUP BY producer_id)
        SELECT producer_id, producer_name, premium, expenses, claims_cost,
               premium - expenses - claims_cost AS underwriting_result,
               {ratio("expenses + claims_cost", "premium", 4)} AS combined_ratio
        FROM per_producer LEFT JOIN $producers USING (producer_id)""",
        lines=lines,
        claims=claims,
        policies=policies,
        producers=producers,
    )


def kyc_exposure(
    profiles: DataFrame, fact_policies: DataFrame, claims: DataFrame
) -> DataFrame:
    """Summarize in-force premium, open claims and triaged claims for each party that is high-risk or due for review."""
    return sql(
        f"""SELECT party_id, kyc_risk_rating, kyc_review_required,
               coalesce(inforce_policies, 0) AS inforce_policies, coalesce(inforce_premium, 0) AS inforce_premium,
               coalesce(open_claims, 0) AS open_claims, coalesce(open_reserves, 0) AS open_reserves,
               coalesce(triaged_claims, 0) AS triaged_claims
        FROM $profiles
        LEFT JOIN (SELECT party_id, count(*) AS inforce_policies, sum(gross_written_premium) AS inforce_premium
                   FROM $policies WHERE is_inforce GROUP BY party_id) USING (party_id)
        LEFT JOIN (SELECT party_id, count_if({IS_OPEN}) AS open_claims,
                          sum(reserve_amount) FILTER (WHERE {IS_OPEN}) AS open_reserves,
                          count_if({NEEDS_TRIAGE}) AS triaged_claims
                   FROM $claims GROUP BY party_id) USING (party_id)
        WHERE kyc_review_required OR kyc_risk_rating = 'HIGH'""",
        profiles=profiles,
        policies=fact_policies,
        claims=claims,
    )


def plan_versus_actual(plan: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compare planned and booked amounts by line, period and metric, including keys present on only one side."""
    return sql(
        f"""WITH both_sides AS (
            SELECT line_of_business, period, metric, CAST(planned_amount AS decimal(28,2)), NULL AS balance
            FROM $plan WHERE {is_in("metric", dict.fromkeys(PLAN_METRICS.values()))}
            UNION ALL
            SELECT line_of_business, posting_period, {recode("gl_category", PLAN_METRICS)}, NULL, balance FROM $booked)
        SELECT line_of_business, period, metric, coalesce(sum(planned_amount), 0) AS planned,
               coalesce(sum(balance), 0) AS actual, actual - planned AS variance
        FROM both_sides GROUP BY line_of_business, period, metric""",
        plan=plan,
        booked=actuals,
    )


def loss_emergence(claims: DataFrame) -> DataFrame:
    """Build the loss triangle by accident year and reporting lag in years."""
    return sql(
        f"""WITH reported AS (
            SELECT line_of_business, year(loss_date) AS accident_year,
                   greatest(year(report_date) - year(loss_date), 0) AS development_year,
                   count(*) AS claims, sum(incurred_amount) AS incurred,
                   sum(IF({LATE_REPORTED}, incurred_amount, 0)) AS late_reported_incurred
            FROM $claims WHERE loss_date IS NOT NULL AND report_date IS NOT NULL GROUP BY ALL)
        SELECT *, sum(claims) OVER so_far AS cumulative_claims, sum(incurred) OVER so_far AS cumulative_incurred
        FROM reported WINDOW so_far AS (PARTITION BY line_of_business, accident_year ORDER BY development_year)""",
        claims=claims,
    )


def estimate_lag_and_severity_quantiles(claims: DataFrame) -> DataFrame:
    """Estimate reporting lag and claim severity quantiles per line of business, using bounded-size sketches."""
    measures = {"lag": "report_lag_days", "incurred": "incurred_amount"}
    levels = list(QUANTILES.values())
    quantiles_df = claims.groupBy("line_of_business").agg(
        F.count("*").alias("claims"),
        *(
            F.percentile_approx(column, levels, QUANTILE_ACCURACY).alias(name)
            for name, column in measures.items()
        ),
    )
    quantile_exprs = (
        f"{name}[{index}] AS {name}_{label}"
        for name in measures
        for index, label in enumerate(QUANTILES)
    )
    return quantiles_df.selectExpr("line_of_business", "claims", *quantile_exprs)


def estimate_distinct_references(lines: DataFrame) -> DataFrame:
    """Estimate distinct policy and claim counts in the ledger lines, by line of business and year.

    Ids are hashed first because the sketch would skip empty strings.
    """

    def estimate_distinct(ref_type: str) -> Column:
        hashed_ref = F.expr(
            f"IF(ref_type = '{ref_type}' AND source_ref IS NOT NULL, xxhash64(source_ref), NULL)"
        )
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed_ref, SKETCH_BITS))

    return lines.groupBy(
        "line_of_business", F.year("posting_date").alias("posting_year")
    ).agg(
        F.count("*").alias("lines"),
        estimate_distinct("POLICY").alias("policies"),
        estimate_distinct("CLAIM").alias("claims"),
    )
