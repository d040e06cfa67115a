"""Entity definitions that specify how each extract is cleaned. Adding an entity only requires a new declaration."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from closebook.functions.conversions import (
    code,
    iso_date,
    money,
    rate,
    trimmed,
    trimmed_code,
)
from closebook.operators.rules import (
    MEDIUM,
    Rule,
    in_range,
    in_set,
    matches,
    not_null,
    references,
)
from closebook.plans.batches import BATCH_ID
from closebook.sources import schemas
from closebook.sources.schemas import Extract

# Accepted KYC statuses, policy statuses and email format.
KYC_STATUSES = ("CLEARED", "PENDING", "REVIEW")
POLICY_STATUSES = ("INFORCE", "EXPIRED", "RENEWED", "CANCELLED")
EMAIL_RULE = matches("email", r"[^@\s]+@[^@\s]+\.[^@\s]+", "CR004")


@dataclass(frozen=True, eq=False)
class Entity:
    """An extract with its type conversions, derived columns and data quality rules.

    Rules run on converted values. ``version_scope`` lists additional deduplication key columns for
    extracts that contain several independent loads.
    """

    extract: Extract
    conversions: Mapping[str, Callable[[str], str]] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)
    checks: tuple[Rule, ...] = ()
    version_scope: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The base name of the entity's tables."""
        return self.extract.name

    @property
    def key(self) -> str:
        """The business key column."""
        return self.extract.key

    @property
    def rules(self) -> tuple[Rule, ...]:
        """A not-null check on the business key, followed by the entity-specific checks."""
        return (not_null(self.key), *self.checks)

    @property
    def parents(self) -> list[str]:
        """The names of the entities whose clean rows are used for referential integrity checks."""
        return [rule.parent for rule in self.checks if rule.parent]


# The rule IDs, bounds and severities below come from the finance team's rule catalogue.
PARTY = Entity(
    schemas.PARTY,
    conversions={
        "legal_name": trimmed,
        "date_of_birth": iso_date,
        "kyc_status": trimmed_code,
        "kyc_risk_rating": trimmed_code,
    },
    derived={"dq_kyc_ok": "kyc_status <> 'REVIEW'"},
    checks=(
        not_null("tax_id", "CR002"),
        in_set("kyc_status", KYC_STATUSES, "DQ_party_kyc_status"),
        EMAIL_RULE,
    ),
)
PRODUCER = Entity(
    schemas.PRODUCER,
    conversions={"commission_rate": rate},
    checks=(in_range("commission_rate", 0, 1, "DQ_producer_commission"),),
)
QUOTE = Entity(
    schemas.QUOTE,
    conversions={
        "sum_insured": money,
        "premium_quoted": money,
        "quote_status": code,
        "quote_date": iso_date,
    },
    derived={"dq_ok": "risk_score BETWEEN 1 AND 100"},
    checks=(
        not_null("party_id"),
        in_range("risk_score", 1, 100, "CR005", MEDIUM),
        in_range("premium_quoted", 0, None, "DQ_quote_premium"),
    ),
)
POLICY = Entity(
    schemas.POLICY,
    conversions={
        "inception_date": iso_date,
        "expiry_date": iso_date,
        "gross_written_premium": money,
        "net_premium": money,
        "policy_status": code,
    },
    checks=(
        not_null("party_id"),
        in_range("gross_written_premium", 0.01, None, "CR001"),
        in_set("policy_status", POLICY_STATUSES, "DQ_policy_status"),
    ),
)
POLICY_FEE = Entity(
    schemas.POLICY_FEE,
    conversions={"amount": money, "billed_date": iso_date},
    checks=(in_range("amount", 0, None, "DQ_fee_amount", MEDIUM),),
)
BILLING = Entity(
    schemas.BILLING,
    conversions={"amount": money, "txn_date": iso_date},
    checks=(not_null("policy_id"),),
)
CLAIM = Entity(
    schemas.CLAIM,
    conversions={
        "loss_date": iso_date,
        "report_date": iso_date,
        "claim_status": code,
        "incurred_amount": money,
        "paid_amount": money,
        "reserve_amount": money,
    },
    derived={
        "report_lag_days": "datediff(report_date, loss_date)",
        "late_arrival": "false",
        "booking_date": "CAST(NULL AS date)",
    },
    checks=(
        references("policy_id", "policy", "CR003"),
        in_range("incurred_amount", 0, None, "DQ_claim_incurred"),
        in_range("paid_amount", 0, None, "DQ_claim_paid", MEDIUM),
        in_range("reserve_amount", 0, None, "DQ_claim_reserve", MEDIUM),
    ),
)
LATE_CLAIM = replace(
    CLAIM,
    extract=schemas.LATE_CLAIM,
    derived={
        "report_lag_days": CLAIM.derived["report_lag_days"],
        "late_arrival": "true",
        "batch_id": BATCH_ID,
    },
    version_scope=("booking_date",),
)
FNOL = Entity(
    schemas.FNOL,
    conversions={"notified_date": iso_date},
    checks=(references("claim_id", "claim", "DQ_fnol_claim_ref"),),
)
TREATY = Entity(
    schemas.TREATY,
    conversions={"ceded_premium": money, "inception_date": iso_date},
    checks=(in_range("ceded_share", 0, 1, "DQ_reins_ceded_share"),),
)
PLAN = Entity(schemas.PLAN, conversions={"planned_amount": money})
HEADCOUNT = Entity(
    schemas.HEADCOUNT,
    conversions={"annual_cost": money},
    checks=(in_range("fte", 0, 1, "DQ_headcount_fte", MEDIUM),),
)
RESERVE_FACTOR = Entity(schemas.RESERVE_FACTOR)
CONFORMANCE_RULE = Entity(schemas.CONFORMANCE_RULE)

BASE_ENTITIES = (
    PARTY,
    PRODUCER,
    QUOTE,
    POLICY,
    POLICY_FEE,
    BILLING,
    CLAIM,
    FNOL,
    TREATY,
    PLAN,
)
"""Entities required in every base load, in dependency order (parents first)."""

OPTIONAL_ENTITIES = (HEADCOUNT, RESERVE_FACTOR, CONFORMANCE_RULE)
"""Entities that are loaded and cleaned only if present. No downstream stage depends on them."""

ENTITIES = {entity.name: entity for entity in (*BASE_ENTITIES, *OPTIONAL_ENTITIES)}
