"""Tests for USD conversion using synthetic exchange rates."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from math import nan

from closebook.plans.currency import convert_to_usd, get_monthly_rates
from closebook.queries.ledger import trial_balance_by_currency, trial_balance_in_dollars
from closebook.sources.schemas import EXCHANGE_RATE_SCHEMA
from tests.support import bag, create_dataframe

EARLY, LATE = date(2025, 2, 1), date(2025, 2, 9)


def test_conversion_uses_latest_valid_rate_as_of_posting_period(spark):
    january = [
        (5, "EUR", "2025-01", 9.0, EARLY),
        (1, "EUR", "2025-01", 8.0, LATE),
        (2, " eur", "2025-01", 1.5, LATE),
    ]
    invalid = [
        (6, "EUR", "2025-01", nan, LATE),
        (7, "EUR", "2025-02", 0.0, LATE),
        (8, "USD", "2025-01", 2.0, LATE),
    ]
    rates_df = get_monthly_rates(
        create_dataframe(
            spark,
            EXCHANGE_RATE_SCHEMA,
            [*january, *invalid, (9, "EUR", "2025-03", 2.0, LATE)],
        )
    )
    expected = {
        ("EUR", "2024-12", None),
        ("EUR", "2025-01", Decimal("1.52")),
        ("EUR", "2025-02", Decimal("1.52")),
        ("EUR", "2025-03", Decimal("2.02")),
        ("EUR", None, None),
        ("usd", None, Decimal("1.01")),
    }
    schema = "currency string, posting_period string, balance decimal(28,2)"
    balances_df = create_dataframe(
        spark, schema, [(*row[:2], Decimal("1.01")) for row in expected]
    )
    assert bag(
        convert_to_usd(balances_df, rates_df),
        "currency",
        "posting_period",
        "balance_usd",
    ) == dict.fromkeys(expected, 1)


def test_conversion_neither_adds_nor_drops_balances(spark, data_dir):
    balances_df = trial_balance_by_currency(spark, str(data_dir / "sf0.001"))
    assert bag(
        trial_balance_in_dollars(spark, str(data_dir / "sf0.001")), *balances_df.columns
    ) == bag(balances_df)
