"""Tests for the period register and the closed-period check."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from closebook.errors import BatchRejectedError, ClosedPeriodViolationError
from closebook.jobs.finance import check_closed_periods, stage_trial_balance
from closebook.jobs.periods import close_periods, read_closings, register_periods
from closebook.plans.batches import Batch
from closebook.plans.ledger import BOOKED, trial_balance
from closebook.plans.periods import REGISTER_SCHEMA
from closebook.run import Run
from tests.extracts import APRIL, FEBRUARY, JANUARY
from tests.support import bag, create_dataframe


def build_period_register(warehouse, *months):
    periods = create_dataframe(
        warehouse.spark, "posting_period string", [(month,) for month in months]
    )
    register_periods(warehouse, periods)
    return warehouse.period_register.read()


def test_close_lag_crosses_year_boundary():
    assert (
        Batch.on(JANUARY).closed_through,
        Batch.on(APRIL, close_lag=4).closed_through,
    ) == ("2025-12", "2025-12")


@pytest.mark.parametrize("closed_through", ["2026-01", "2026-02", "2025-13", "2025-1"])
def test_closed_through_must_be_valid_month_before_batch_period(closed_through):
    with pytest.raises(BatchRejectedError):
        Batch(JANUARY, closed_through)


def test_period_uses_earliest_applicable_closing_even_if_registered_later(warehouse):
    build_period_register(warehouse, "2025-11", None)
    close_periods(warehouse, [Batch.on(JANUARY)], closed_by="first clerk")
    close_periods(warehouse, [Batch.on(APRIL)], closed_by="second clerk")
    periods = build_period_register(warehouse, "2019-03", "2025-11", "2026-09")
    assert bag(
        periods,
        "posting_period",
        "status",
        "closed_on",
        "closed_by",
        "closed_at IS NOT NULL",
    ) == {
        ("2019-03", "CLOSED", JANUARY, "first clerk", True): 1,
        ("2025-11", "CLOSED", JANUARY, "first clerk", True): 1,
        ("2026-01", "CLOSED", APRIL, "second clerk", True): 1,
        ("2026-04", "OPEN", None, None, False): 1,
        ("2026-09", "OPEN", None, None, False): 1,
    }


def test_period_close_is_irreversible(warehouse):
    close_periods(warehouse, [Batch.on(JANUARY), Batch.on(FEBRUARY)])
    before = bag(warehouse.period_register.read())
    close_periods(warehouse, [Batch.on(FEBRUARY)], closed_by="someone else")
    assert bag(warehouse.period_register.read()) == before

    with pytest.raises(BatchRejectedError, match="2026-01 is closed"):
        close_periods(warehouse, [Batch.on(date(2026, 1, 31))])
    close_periods(warehouse, [Batch(APRIL, "2020-01")])
    assert read_closings(warehouse)[-1].batch.closed_through == "2026-01"


def test_offsetting_changes_fail_closed_period_check(spark, warehouse):
    def make_balances(**by_region):
        schema = """account_code string, line_of_business string, region string, posting_period string,
            balance decimal(28,2), posting_count bigint"""
        rows = [
            ("5000", None, region, "2025-11", Decimal(amount), 1)
            for region, amount in by_region.items()
        ]
        return create_dataframe(spark, schema, rows)

    batch = Batch(JANUARY, "2025-11")
    warehouse.trial_balance.replace(make_balances(north=10, south=20, east=1, gone=0))
    staged = warehouse.trial_balance.snapshot().with_parts(
        make_balances(north=20, south=10, east=1, new=0), [batch.id]
    )
    with pytest.raises(ClosedPeriodViolationError, match="changes 4 balance"):
        check_closed_periods(warehouse, staged, [batch], Run.start())
    logged = bag(
        warehouse.closed_period_log.read(),
        "balances_before",
        "balances_after",
        "total_before",
        "total_after",
    )
    assert logged == {(4, 4, 31, 31): 1}
    check_closed_periods(warehouse, staged, [Batch(JANUARY, "2025-10")], Run.start())


@pytest.mark.parametrize("row", [{"posting_period": "2025-12"}, {"status": "OPEN"}])
def test_register_rejects_null_period_or_status(spark, warehouse, row):
    before = bag(build_period_register(warehouse, "2025-11"))
    with pytest.raises(SparkRuntimeException, match="must not be null"):
        warehouse.period_register.replace(
            create_dataframe(spark, REGISTER_SCHEMA, [row])
        )
    assert bag(warehouse.period_register.read()) == before


def test_year_of_daily_batches_matches_full_rebuild(spark, warehouse):
    batches = [Batch.on(date(2026, 1, 1) + timedelta(days)) for days in range(365)]
    run = Run.start()
    opening = [("5000", None, "north", "2025-12", Decimal(7), None)]
    posted = [
        ("5000", None, f"r{day % 3}", batch.period, Decimal(day), batch.id)
        for day, batch in enumerate(batches)
    ]
    schema = """account_code string, line_of_business string, region string, posting_period string,
        amount decimal(18,2), batch_id string"""
    gl_lines = create_dataframe(spark, schema, opening + posted)

    warehouse.trial_balance.replace(
        trial_balance(gl_lines.filter("batch_id IS NULL"), BOOKED)
    )
    staged = stage_trial_balance(
        warehouse, gl_lines, BOOKED, [batch.id for batch in batches], run
    )
    rebuilt = trial_balance(gl_lines, BOOKED)
    assert bag(staged.read(), *rebuilt.columns) == bag(rebuilt)

    totals = {
        batch.id: sum(
            row[4] for row in opening + posted if row[3] <= batch.closed_through
        )
        for batch in batches
    }
    logged = check_closed_periods(warehouse, staged, batches, run)
    assert dict(logged.select("batch_id", "total_after").collect()) == totals
