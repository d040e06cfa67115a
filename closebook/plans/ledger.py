"""Build the general ledger and its trial balances. Amounts are summed without currency conversion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.periods import period_of
from closebook.functions.sql import literal, sql
from closebook.operators.layout import create_literal_df, union_all, with_defaults
from closebook.plans.chart import (
    ACCOUNT_CATEGORY,
    ACCOUNT_NAME,
    CLAIMS,
    CLAIMS_COST,
    CURRENCY,
    FEES,
    PREMIUMS,
    Subledger,
)

BALANCE_KEY = ("account_code", "line_of_business", "region")
"""Key columns that identify a balance within a period."""

BOOKED = "posting_period"
"""The period in which a line was booked. Closed periods never change in this view."""

RESTATED = "origin_period"
"""The period to which a line belongs, regardless of when it was booked."""

LINE_COLUMNS = (
    "account_code",
    "record_id",
    "ref_type",
    "source_ref",
    "account_name",
    "gl_category",
    "line_of_business",
    "region",
    "currency",
    "amount",
    "posting_date",
    "posting_period",
    "origin_period",
    "entry_type",
    "gl_id",
)
"""Business columns of a ledger line. Lines also have batch, booking date and source lineage columns."""

AUDIT_DEFAULTS = {
    "entry_type": "'ORIGINAL'",
    "origin_period": "posting_period",
    "late_arrival": "false",
    "batch_id": "CAST(NULL AS string)",
}
"""Audit columns required on every line for late-arrival handling, with their base load defaults."""


def build_ledger_lines(subledger: Subledger, records: DataFrame) -> DataFrame:
    """Build original ledger lines from clean records, unpivoting all measures in a single scan."""
    stack_args = ", ".join(
        f"{posting.condition}, {posting.account}, {posting.amount}, {posting.date}"
        for posting in subledger.postings
    )
    stack_expr = f"stack({len(subledger.postings)}, {stack_args}) AS (posts, account_code, posted_amount, posting_date)"
    return (
        records.selectExpr("*", stack_expr)
        .filter("posts")
        .selectExpr(
            "account_code",
            f"{subledger.record_id} AS record_id",
            f"{literal(subledger.ref_type)} AS ref_type",
            f"{subledger.source_ref} AS source_ref",
            f"{ACCOUNT_NAME} AS account_name",
            f"{ACCOUNT_CATEGORY} AS gl_category",
            "line_of_business",
            "region",
            f"{CURRENCY} AS currency",
            "posted_amount AS amount",
            "posting_date",
            f"{period_of('posting_date')} AS posting_period",
            "posting_period AS origin_period",
            "'ORIGINAL' AS entry_type",
            "concat_ws('-', ref_type, source_ref, account_code, entry_type, posting_period) AS gl_id",
            "false AS late_arrival",
            "CAST(NULL AS string) AS batch_id",
            f"'raw_{subledger.entity}' AS source_table",
            "source_system",
            "extract_ts",
            "posting_date AS booking_date",
        )
    )


def base_ledger(
    policies: DataFrame, fact_fees: DataFrame, claims: DataFrame
) -> DataFrame:
    """Build one ledger line per premium, fee, paid loss and reserve, keyed by ``account_code`` and ``record_id``."""
    return union_all(
        [
            build_ledger_lines(PREMIUMS, policies),
            build_ledger_lines(FEES, fact_fees),
            build_ledger_lines(CLAIMS, claims),
        ]
    )


def with_audit_columns(lines: DataFrame) -> DataFrame:
    """Backfill audit columns on a ledger that predates late-arrival handling, preserving existing values."""
    return with_defaults(
        with_defaults(lines, AUDIT_DEFAULTS),
        {"booking_date": "IF(late_arrival, NULL, posting_date)"},
    )


def trial_balance(lines: DataFrame, *group_by: str) -> DataFrame:
    """Return the balance and line count by account, line of business, region and the ``group_by`` columns."""
    return _aggregate_balances(lines, group_by, F.sum("amount"), F.count("*"))


def roll_up_balances(balances: DataFrame, *group_by: str) -> DataFrame:
    """Roll up a trial balance to a coarser grain without rescanning the ledger."""
    return _aggregate_balances(
        balances,
        group_by,
        F.sum("balance").cast("decimal(28,2)"),
        F.sum("posting_count"),
    )


def _aggregate_balances(
    df: DataFrame, group_by: Sequence[str], balance_expr: Column, count_expr: Column
) -> DataFrame:
    return df.groupBy(*BALANCE_KEY, *group_by).agg(
        F.expr(ACCOUNT_NAME).alias("account_name"),
        F.expr(ACCOUNT_CATEGORY).alias("gl_category"),
        balance_expr.alias("balance"),
        count_expr.alias("posting_count"),
    )


def calculate_affected_balances(
    opening_balances: DataFrame, journals: DataFrame, period_column: str
) -> DataFrame:
    """Return the full trial balance of the affected periods after each batch of ``journals``.

    ``opening_balances`` is the trial balance before the first batch. The calculation is incremental: the
    ledger is not rescanned, and a running sum processes each movement once regardless of the batch count.
    """
    key_columns = (*BALANCE_KEY, period_column)
    movements = union_all(
        [
            opening_balances.withColumn("batch_id", F.lit("")),
            trial_balance(journals, period_column, "batch_id"),
        ]
    )
    affected_periods = journals.selectExpr(
        "batch_id", f"{period_column} AS touched_period", "true AS wanted"
    ).distinct()
    affected_keys = (
        movements.select(*key_columns)
        .distinct()
        .join(affected_periods, F.expr(f"{period_column} <=> touched_period"))
    )
    running_window = Window.partitionBy(*key_columns).orderBy("batch_id")
    running_totals = {
        name: F.sum(name).over(running_window) for name in ("balance", "posting_count")
    }
    snapshots = (
        union_all([movements, affected_keys])
        .withColumns(running_totals)
        .filter("wanted AND posting_count > 0")
    )
    return roll_up_balances(snapshots, period_column, "batch_id")


def build_daybook(lines: DataFrame, period_register: DataFrame) -> DataFrame:
    """Summarize daily postings with their period's open or closed status and the end-of-day account balance.

    Lines with a null booking date are excluded from balances. The running sum is over daily aggregates
    per period, not individual lines.
    """
    return sql(
        """WITH daily AS (
            SELECT booking_date, account_code, entry_type, posting_period, count(*) AS lines, sum(amount) AS amount
            FROM $lines GROUP BY ALL)
        SELECT booking_date, account_code, entry_type, posting_period, status AS period_status, lines, amount,
               sum(IF(booking_date IS NULL, NULL, coalesce(amount, 0)))
                   OVER (PARTITION BY account_code ORDER BY booking_date NULLS FIRST) AS account_balance
        FROM daily LEFT JOIN $register USING (posting_period)""",
        lines=lines,
        register=period_register,
    )


def summarize_account_periods(lines: DataFrame) -> DataFrame:
    """Return the balance and line count by account and posting period."""
    return lines.groupBy("account_code", BOOKED).agg(
        F.sum("amount").alias("balance"), F.count("*").alias("posting_count")
    )


def summarize_entries(lines: DataFrame) -> DataFrame:
    """Aggregate line counts and amounts by the audit columns, to verify that a migration left no line unclassified."""
    grouped = lines.groupBy("entry_type", "late_arrival", BOOKED, RESTATED)
    return grouped.agg(F.count("*").alias("lines"), F.sum("amount").alias("amount"))


def build_version_history(balances: DataFrame, batch_ids: Sequence[str]) -> DataFrame:
    """Build one row per ledger version: the base load, then each batch in order, including those with no postings.

    ``balances`` is a trial balance by ``batch_id``. Running totals are computed over one row per version.
    """
    versions = create_literal_df(
        balances.sparkSession,
        [
            {"version": version, "batch_id": batch_id}
            for version, batch_id in enumerate([None, *batch_ids])
        ],
        "version int, batch_id string",
    )
    return sql(
        f"""WITH added AS (
            SELECT batch_id, max(version) AS version, coalesce(sum(posting_count), 0) AS lines_added,
                   {CLAIMS_COST} AS claim_cost_added
            FROM $figures GROUP BY batch_id)
        SELECT version, batch_id, IF(version = 0, 'LOAD', 'APPEND') AS operation,
               lines_added, sum(lines_added) OVER so_far AS total_lines,
               claim_cost_added, sum(claim_cost_added) OVER so_far AS claim_cost
        FROM added WINDOW so_far AS (ORDER BY version)""",
        figures=union_all([balances, versions]),
    )
