"""Finance dashboard datasets, built only from trial balances, the late-arrival log and the period register."""

from __future__ import annotations

from decimal import Decimal

from closebook.functions.periods import first_day
from closebook.functions.ratios import unrounded_ratio
from closebook.functions.sql import Rows, sql
from closebook.plans.chart import CLAIMS_COST, EXPENSES, PREMIUM

_TOTALS = f"{PREMIUM} AS premium, {CLAIMS_COST} AS claims_cost, {EXPENSES} AS expenses"
_RESULT = "premium - claims_cost - expenses AS underwriting_result"
_LOSS_RATIO = f"{unrounded_ratio('claims_cost', 'premium')} AS loss_ratio"
_COMBINED_RATIO = (
    f"{unrounded_ratio('claims_cost + expenses', 'premium')} AS combined_ratio"
)


def _window_start(lookback_months: int) -> str:
    """Return SQL for the start of the lookback window, relative to the latest period in ``$booked``, not today."""
    return f"(SELECT add_months({first_day('max(posting_period)')}, -{int(lookback_months)}) FROM $booked)"


def get_headline_metrics(booked: Rows) -> Rows:
    """Return one row of portfolio-wide metrics. All values are null if the ledger is empty."""
    return sql(
        f"SELECT *, {_RESULT}, {_LOSS_RATIO}, {_COMBINED_RATIO} FROM (SELECT {_TOTALS} FROM $booked)",
        booked=booked,
    )


def get_results_by_line(booked: Rows) -> Rows:
    """Return the underwriting result per line of business across all periods."""
    return sql(
        f"""SELECT line_of_business, premium, claims_cost, {_RESULT}, {_COMBINED_RATIO}
        FROM (SELECT line_of_business, {_TOTALS} FROM $booked GROUP BY line_of_business)""",
        booked=booked,
    )


def get_ratio_trend(booked: Rows, restated: Rows, lookback_months: int = 36) -> Rows:
    """Return booked and restated monthly loss and combined ratios from ``lookback_months`` before the latest period."""
    return sql(
        f"""WITH both_views AS (
            SELECT 'Booked (posting period)' AS ledger_view, posting_period AS period, gl_category, balance FROM $booked
            UNION ALL
            SELECT 'Restated (origin period)', origin_period, gl_category, balance FROM $restated),
        monthly AS (
            SELECT {first_day("period")} AS period_month, ledger_view, {_TOTALS}
            FROM both_views GROUP BY period, ledger_view)
        SELECT period_month, ledger_view, {_LOSS_RATIO}, {_COMBINED_RATIO}
        FROM monthly WHERE period_month >= {_window_start(lookback_months)}""",
        booked=booked,
        restated=restated,
    )


def get_category_balances(booked: Rows, lookback_months: int = 24) -> Rows:
    """Return booked balances by month and category from ``lookback_months`` before the latest period."""
    return sql(
        f"""SELECT {first_day("posting_period")} AS period_month, gl_category, sum(balance) AS balance
        FROM $booked GROUP BY posting_period, gl_category HAVING period_month >= {_window_start(lookback_months)}""",
        booked=booked,
    )


def get_account_balances(booked: Rows) -> Rows:
    """Return the balance and posting count for each account."""
    return sql(
        """SELECT account_code, account_name, gl_category, sum(balance) AS balance, sum(posting_count) AS postings
        FROM $booked GROUP BY account_code, account_name, gl_category""",
        booked=booked,
    )


def get_top_restatements(
    booked: Rows,
    restated: Rows,
    limit: int = 50,
    threshold: Decimal = Decimal("0.00005"),
) -> Rows:
    """Return up to ``limit`` months with the largest absolute loss ratio restatement above ``threshold``.

    Journals never affect premium, so a month's booked and restated ratios share a denominator and the
    threshold comparison is exact.
    """
    return sql(
        f"""WITH as_booked AS (
            SELECT posting_period AS period, CAST({PREMIUM} AS decimal(28,2)) AS premium, {CLAIMS_COST} AS booked_cost
            FROM $booked GROUP BY posting_period),
        as_restated AS (
            SELECT origin_period AS period, {CLAIMS_COST} AS restated_cost FROM $restated GROUP BY origin_period)
        SELECT period, {unrounded_ratio("booked_cost", "premium")} AS booked_loss_ratio,
               {unrounded_ratio("restated_cost", "premium")} AS restated_loss_ratio,
               {unrounded_ratio("(restated_cost - booked_cost) * 100", "premium")} AS restatement_pts
        FROM as_booked JOIN as_restated USING (period)
        WHERE premium <> 0 AND abs(restated_cost - booked_cost) > {threshold:f}BD * abs(premium)
        ORDER BY abs(restatement_pts) DESC, period LIMIT {int(limit)}""",
        booked=booked,
        restated=restated,
    )


def get_late_claim_metrics(arrival_log: Rows, period_register: Rows) -> Rows:
    """Return one row of late-claim and period-close metrics."""
    return sql(
        """WITH closed AS (SELECT posting_period FROM $register WHERE status = 'CLOSED'),
        late AS (
            SELECT count(DISTINCT batch_id) AS late_batches, count(DISTINCT claim_id) AS late_claims,
                   coalesce(sum(adjustment) FILTER (WHERE entry_type = 'PRIOR_PERIOD_ADJ'), 0) AS prior_period_adj,
                   coalesce(sum(adjustment) FILTER (WHERE entry_type = 'LATE_ADJ'), 0) AS open_period_adj
            FROM $log)
        SELECT *, (SELECT count(*) FROM closed) AS closed_periods,
               (SELECT max(posting_period) FROM closed) AS closed_through
        FROM late""",
        log=arrival_log,
        register=period_register,
    )


def get_adjustments_by_origin(arrival_log: Rows) -> Rows:
    """Sum adjustments by origin month and entry type."""
    return sql(
        f"""SELECT {first_day("origin_period")} AS origin_month, entry_type, sum(adjustment) AS adjustment
        FROM $log GROUP BY origin_period, entry_type""",
        log=arrival_log,
    )


def get_adjustments_by_type(arrival_log: Rows) -> Rows:
    """Sum adjustments and count claims by late type (newly reported or development) and category (paid or reserve)."""
    return sql(
        """SELECT late_type, gl_category, sum(adjustment) AS adjustment, count(DISTINCT claim_id) AS claims
        FROM $log GROUP BY late_type, gl_category""",
        log=arrival_log,
    )
