"""The chart of accounts and the posting rules for business records."""

from __future__ import annotations

from dataclasses import dataclass

from closebook.functions.sql import is_in, recode

CURRENCY = "coalesce(currency, 'USD')"
"""SQL expression for a record's posting currency."""

# Maps account code to (name, category). Amounts keep their natural sign on every account.
ACCOUNTS = {
    "4000": ("Gross Written Premium", "REVENUE"),
    "5000": ("Losses Paid", "LOSS"),
    "5100": ("Loss Reserves", "RESERVE"),
    "6100": ("Broker Commission", "EXPENSE"),
    "6200": ("Taxes & Fees", "EXPENSE"),
}

# Maps fee type to the account it is charged to. Other fee types are not posted.
FEE_ACCOUNTS = {
    "BROKER_COMMISSION": "6100",
    "TAX": "6200",
    "SURCHARGE": "6200",
    "POLICY_FEE": "6200",
}

ACCOUNT_NAME = recode(
    "account_code", {code: name for code, (name, _) in ACCOUNTS.items()}
)
ACCOUNT_CATEGORY = recode(
    "account_code", {code: category for code, (_, category) in ACCOUNTS.items()}
)


@dataclass(frozen=True)
class Posting:
    """The posting rule for one measure: post ``amount`` to ``account`` on ``date`` if ``condition`` holds.

    All fields except ``measure`` are SQL expressions over the record's columns.
    """

    measure: str
    account: str
    amount: str
    date: str
    condition: str = "true"


@dataclass(frozen=True)
class Subledger:
    """A source entity that feeds the ledger, and the policy or claim that its lines reference."""

    entity: str
    record_id: str
    ref_type: str
    source_ref: str
    postings: tuple[Posting, ...]


PREMIUMS = Subledger(
    "policy",
    record_id="policy_id",
    ref_type="POLICY",
    source_ref="policy_id",
    postings=(
        Posting(
            "premium",
            "'4000'",
            "gross_written_premium",
            "inception_date",
            "gross_written_premium > 0",
        ),
    ),
)
FEES = Subledger(
    "policy_fee",
    record_id="fee_id",
    ref_type="POLICY",
    source_ref="policy_id",
    postings=(
        Posting(
            "fees",
            recode("fee_type", FEE_ACCOUNTS),
            "amount",
            "billed_date",
            is_in("fee_type", FEE_ACCOUNTS),
        ),
    ),
)
CLAIMS = Subledger(
    "claim",
    record_id="claim_id",
    ref_type="CLAIM",
    source_ref="claim_id",
    postings=(
        Posting("paid", "'5000'", "paid_amount", "loss_date", "paid_amount > 0"),
        Posting(
            "reserve", "'5100'", "reserve_amount", "report_date", "reserve_amount > 0"
        ),
    ),
)
SUBLEDGERS = (PREMIUMS, FEES, CLAIMS)


def sum_categories_sql(*categories: str, amount: str = "balance") -> str:
    """Build a SQL aggregate that sums ``amount`` over the given categories, or 0 if a group has none of them."""
    return f"sum(IF({is_in('gl_category', categories)}, coalesce({amount}, 0), 0))"


PREMIUM = sum_categories_sql("REVENUE")
EXPENSES = sum_categories_sql("EXPENSE")
CLAIMS_COST = sum_categories_sql("LOSS", "RESERVE")
