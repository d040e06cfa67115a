"""Build the claim fact table and the fraud triage list."""

from __future__ import annotations

from pyspark.sql import DataFrame

from closebook.operators.joins import lookup
from closebook.operators.merge import DELETE_FLAG
from closebook.operators.versions import first_per_key
from closebook.plans.master_data import select_insured_attributes

# Business rules for open claims, severity bands, triage eligibility and triage priority.
IS_OPEN = "claim_status IN ('OPEN', 'REOPENED')"
SEVERITY_BAND = """CASE WHEN incurred_amount >= 10000000 THEN 'SEVERE'
    WHEN incurred_amount >= 1000000 THEN 'LARGE' ELSE 'ATTRITIONAL' END"""
NEEDS_TRIAGE = "(fraud_flag OR litigation_flag OR report_lag_days > 60)"
TRIAGE_PRIORITY = "CASE WHEN fraud_score >= 0.75 THEN 'P1' WHEN fraud_score >= 0.55 THEN 'P2' ELSE 'P3' END"

LATE_REPORTED = "startswith(claim_id, 'CLM9')"
"""The source system uses a separate ID range for claims first reported after the base load."""

AMOUNT_COLUMNS = ("incurred_amount", "paid_amount", "reserve_amount")
LATE_ARRIVAL_COLUMNS = ("late_arrival", "booking_date")
"""Columns recording whether a claim's current row arrived in a late batch, and that batch's booking date."""

_FNOL_COLUMNS = ("channel", "catastrophe_flag", "notified_date")
_RISK_INDICATOR_COLUMNS = (
    "fraud_score",
    "fraud_flag",
    "litigation_flag",
    "report_lag_days",
)
_TRIAGE_COLUMNS = (
    "claim_id",
    "policy_id",
    "insured_name",
    "line_of_business",
    "region",
    *AMOUNT_COLUMNS,
    *_RISK_INDICATOR_COLUMNS,
    "cause_of_loss",
    "kyc_risk_rating",
    f"{TRIAGE_PRIORITY} AS triage_priority",
)


def classify_claims(claims: DataFrame) -> DataFrame:
    """Add the ``is_open``, ``accident_year`` and ``severity_band`` columns."""
    return claims.selectExpr(
        "*",
        f"{IS_OPEN} AS is_open",
        "year(loss_date) AS accident_year",
        f"{SEVERITY_BAND} AS severity_band",
    )


def first_notices(notices: DataFrame) -> DataFrame:
    """Return the earliest notice of loss per claim. Null dates sort last and the lowest ID breaks ties."""
    return first_per_key(notices, "claim_id", "notified_date NULLS LAST, fnol_id")


def fact_claim(claims: DataFrame, notices: DataFrame, parties: DataFrame) -> DataFrame:
    """Classify claims and join notice and insured attributes. ``notices`` must have at most one row per claim."""
    with_notices = lookup(
        classify_claims(claims), notices.select("claim_id", *_FNOL_COLUMNS), "claim_id"
    )
    return lookup(with_notices, select_insured_attributes(parties), "party_id").select(
        "claim_id",
        "policy_id",
        "party_id",
        "line_of_business",
        "region",
        "loss_date",
        "report_date",
        "claim_status",
        "cause_of_loss",
        *AMOUNT_COLUMNS,
        "currency",
        *_RISK_INDICATOR_COLUMNS,
        *_FNOL_COLUMNS,
        "insured_name",
        "kyc_risk_rating",
        "is_open",
        "accident_year",
        "severity_band",
        *LATE_ARRIVAL_COLUMNS,
    )


def prioritize_claims(claims: DataFrame) -> DataFrame:
    """Return fraud-flagged, litigated or late-reported claims with their priority, for triage counts."""
    return claims.filter(NEEDS_TRIAGE).selectExpr(
        "*", f"{TRIAGE_PRIORITY} AS triage_priority"
    )


def fraud_triage(fact_claims: DataFrame) -> DataFrame:
    """Build the list of claims for fraud investigators to review."""
    return fact_claims.filter(NEEDS_TRIAGE).selectExpr(*_TRIAGE_COLUMNS)


def build_triage_changes(late_facts: DataFrame) -> DataFrame:
    """Build the change set for the triage list, marking each revised claim as an upsert or a delete."""
    return late_facts.selectExpr(
        *_TRIAGE_COLUMNS, "batch_id", f"{NEEDS_TRIAGE} IS NOT TRUE AS {DELETE_FLAG}"
    )
