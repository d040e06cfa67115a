"""Tests comparing adjustment journals with a reference implementation that posts batches sequentially."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal
from typing import NamedTuple

import pytest

from closebook.operators.layout import union_all
from closebook.plans.batches import Batch, closed_through
from closebook.plans.book import Book
from closebook.plans.entities import LATE_CLAIM
from closebook.plans.journals import adjustment_journals, claim_lines
from closebook.sources import schemas
from closebook.sources.scratch import materialize
from tests.extracts import BOOKING_DATES, claim, policy, write_book
from tests.support import bag

ACCOUNTS = {
    "5000": ("paid_amount", "loss_date"),
    "5100": ("reserve_amount", "report_date"),
}


class JournalLine(NamedTuple):
    batch_id: str | None
    source_ref: str
    account_code: str
    origin_period: str | None
    posting_period: str | None
    entry_type: str
    amount: Decimal
    line_of_business: str | None
    currency: str


def get_period_and_amount(row, account):
    amount, event_date = (row[column] for column in ACCOUNTS[account])
    return event_date and event_date[:7], Decimal(repr(amount or 0))


def compute_expected_journals(base_claims, late_claims, close_lag):
    """Return the expected journal lines, computing each adjustment from the ledger posted so far."""
    ledger = []
    for row, account in ((row, account) for row in base_claims for account in ACCOUNTS):
        period, amount = get_period_and_amount(row, account)
        if amount > 0:
            dimensions = row["line_of_business"], row["currency"] or "USD"
            ledger.append(
                JournalLine(
                    None,
                    row["claim_id"],
                    account,
                    period,
                    period,
                    "ORIGINAL",
                    amount,
                    *dimensions,
                )
            )
    for row in sorted(late_claims, key=lambda row: row["booking_date"]):
        for account in ACCOUNTS:
            ledger += compute_adjustments(
                ledger, row, account, Batch.on(row["booking_date"], close_lag)
            )
    return Counter(line for line in ledger if line.batch_id)


def compute_adjustments(ledger, row, account, batch):
    posted_lines = [
        line
        for line in ledger
        if (line.source_ref, line.account_code) == (row["claim_id"], account)
    ]
    target_period, target_amount = get_period_and_amount(row, account)
    for period in {target_period, *(line.origin_period for line in posted_lines)}:
        period_lines = [line for line in posted_lines if line.origin_period == period]
        difference = (target_amount if period == target_period else 0) - sum(
            line.amount for line in period_lines
        )
        if not difference:
            continue
        if period == target_period:
            dimensions = row["line_of_business"], row["currency"] or "USD"
        else:
            lines_of_business = [
                line.line_of_business for line in period_lines if line.line_of_business
            ]
            dimensions = min(lines_of_business, default=None), min(
                line.currency for line in period_lines
            )
        is_closed = period is not None and period <= batch.closed_through
        posting = (
            (batch.period, "PRIOR_PERIOD_ADJ") if is_closed else (period, "LATE_ADJ")
        )
        yield JournalLine(
            batch.id,
            row["claim_id"],
            account,
            period,
            *posting,
            difference,
            *dimensions,
        )


@pytest.fixture(scope="module")
def histories(tmp_path_factory):
    """Generate random claim histories with changed and unchanged values and moves back and forth between periods."""
    rng = random.Random(7)
    amounts = [None, 0.0, -5.0, 10.0, 10.0, 12.5]
    dates = [None, "2025-09-09", "2026-01-20", "2026-03-01"]

    def make_random_claim(number, **columns):
        return claim(
            f"CLM{number}",
            *rng.choices(amounts, k=2),
            loss_date=rng.choice(dates),
            report_date=rng.choice(dates),
            line_of_business=rng.choice([None, "Cyber", "Marine", "Motor"]),
            currency=rng.choice([None, "EUR", "ZAR"]),
            **columns,
        )

    base_claims = [make_random_claim(number) for number in range(400)]
    late_claims = [
        make_random_claim(i, booking_date=day)
        for day in BOOKING_DATES
        for i in rng.sample(range(500), 350)
    ]
    book = {
        schemas.POLICY: [policy("POL1")],
        schemas.CLAIM: base_claims,
        schemas.LATE_CLAIM: late_claims,
    }
    return (
        write_book(tmp_path_factory.mktemp("histories"), book),
        base_claims,
        late_claims,
    )


@pytest.mark.parametrize("close_lag", [1, 4])
def test_single_pass_backlog_matches_sequential_reference(spark, histories, close_lag):
    folder, base_claims, late_claims = histories
    book = Book(spark, folder)
    closed_through_expr = closed_through(
        Batch.on(day, close_lag) for day in BOOKING_DATES
    )
    journals_df = adjustment_journals(
        book.clean(LATE_CLAIM), book.revised_claim_lines, closed_through_expr
    )
    assert bag(journals_df, *JournalLine._fields) == compute_expected_journals(
        base_claims, late_claims, close_lag
    )


def test_incremental_batches_match_reference_and_rerun_is_idempotent(spark, histories):
    folder, base_claims, late_claims = histories
    book = Book(spark, folder)

    def build_journals(ledger_df, batch):
        claims_df = book.clean(LATE_CLAIM).filter(f"batch_id = '{batch.id}'")
        return adjustment_journals(
            claims_df, claim_lines(ledger_df, claims_df), f"'{batch.closed_through}'"
        )

    ledger_df = book.base_claim_lines
    for batch in book.batches:
        ledger_df = materialize(
            union_all([ledger_df, build_journals(ledger_df, batch)])
        )
    assert bag(
        ledger_df.filter("late_arrival"), *JournalLine._fields
    ) == compute_expected_journals(base_claims, late_claims, close_lag=1)
    assert build_journals(ledger_df, book.batches[-1]).isEmpty()
