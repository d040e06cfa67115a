"""Build adjustment journals from the delta between a revised claim's required and booked amounts.

A claim has one *position* per account: an amount in an origin period. Each batch supplies a new one.
A claim's booked lines and required positions form a short timeline with a few rows per batch. Window
functions over these timelines process any number of batches in one shuffle, without a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.conversions import MONEY
from closebook.functions.periods import first_day, period_of
from closebook.functions.sql import literal
from closebook.operators.joins import restrict
from closebook.plans.chart import ACCOUNT_CATEGORY, ACCOUNT_NAME, CLAIMS, CURRENCY
from closebook.plans.claims import LATE_REPORTED

_POSITION_KEY = ("claim_id", "account_code", "origin_period")
_BOOKING_DIMENSIONS = ("line_of_business", "region", "currency")


def calculate_required_positions(claims: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot each claim row into its required position per account. Zeros are kept so released amounts are reversed.

    ``extra_columns`` lists additional claim columns or expressions to include in the output.
    """
    stack_args = ", ".join(
        f"{posting.account}, coalesce({posting.amount}, 0), {posting.date}"
        for posting in CLAIMS.postings
    )
    return claims.selectExpr(
        "*",
        f"stack({len(CLAIMS.postings)}, {stack_args}) AS (account_code, amount, origin_date)",
    ).selectExpr(
        "claim_id",
        "account_code",
        f"{period_of('origin_date')} AS origin_period",
        "origin_date",
        "amount",
        "line_of_business",
        "region",
        f"{CURRENCY} AS currency",
        *extra_columns,
    )


def claim_lines(lines: DataFrame, claims: DataFrame | None = None) -> DataFrame:
    """Return claim ledger lines, optionally filtered to the ``claim_id`` values in ``claims``."""
    all_claim_lines = lines.filter(f"ref_type = {literal(CLAIMS.ref_type)}").selectExpr(
        "*", "source_ref AS claim_id"
    )
    return (
        all_claim_lines
        if claims is None
        else restrict(all_claim_lines, claims, "claim_id")
    )


def calculate_booked_positions(booked_lines: DataFrame) -> DataFrame:
    """Sum the output of ``claim_lines`` by claim, account and origin period."""
    return booked_lines.groupBy(*_POSITION_KEY).agg(
        F.sum("amount").cast(MONEY).alias("amount"),
        *(F.min(name).alias(name) for name in _BOOKING_DIMENSIONS),
    )


def adjustment_journals(
    late_claims: DataFrame, booked_lines: DataFrame, closed_through: str
) -> DataFrame:
    """Build the ledger lines that adjust ``booked_lines`` to match each batch of ``late_claims`` in order.

    ``late_claims`` must have at most one row per ``claim_id`` and ``batch_id``. ``closed_through`` is a SQL
    expression for the last closed month as of a row's batch. A journal posts to its origin period if that
    is open or null, and to the booking month if it is closed. Unchanged positions produce no line.
    """
    arrival_expr = f"""struct(batch_id, booking_date, {closed_through} AS closed_through, source_system, extract_ts,
        origin_period) AS arrival"""
    required = calculate_required_positions(
        late_claims, "report_lag_days", arrival_expr
    )
    booked = booked_lines.select(*_POSITION_KEY, "amount", *_BOOKING_DIMENSIONS)
    timelines = required.unionByName(booked, allowMissingColumns=True)
    return _to_ledger_lines(_calculate_deltas(_with_releases(timelines)))


def _with_releases(timelines: DataFrame) -> DataFrame:
    """Add a zero position wherever the next batch moves a claim to a different origin period.

    Booked lines have a null ``arrival``, so they sort first in their timeline.
    """
    batch_window = Window.partitionBy("claim_id", "account_code").orderBy(
        "arrival.batch_id"
    )
    origin_changed = "next_arrival IS NOT NULL AND next_arrival.origin_period IS DISTINCT FROM origin_period"
    return (
        timelines.withColumn(
            "next_arrival", F.expr("lead(arrival) IGNORE NULLS").over(batch_window)
        )
        .selectExpr(
            "*",
            f"explode(IF({origin_changed}, array(false, true), array(false))) AS released",
        )
        .selectExpr(
            *_POSITION_KEY,
            "released",
            "IF(released, next_arrival.batch_id, arrival.batch_id) AS batch_id",
            "IF(released, next_arrival, arrival) AS arrival",
            "IF(released, 0, amount) AS amount",
            *(
                f"IF(released, NULL, {name}) AS {name}"
                for name in (*_BOOKING_DIMENSIONS, "origin_date", "report_lag_days")
            ),
        )
    )


def _calculate_deltas(timelines: DataFrame) -> DataFrame:
    """Return positions that differ from the previous position, or from the booked total if there is none.

    A release uses the minimum line of business, region and currency of the lines it reverses.
    """
    preceding_window = (
        Window.partitionBy(*_POSITION_KEY)
        .orderBy("batch_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_position = F.expr(
        "last(IF(batch_id IS NULL, NULL, amount)) IGNORE NULLS"
    ).over(preceding_window)
    previously_booked = F.coalesce(
        previous_position, F.sum("amount").over(preceding_window), F.lit(0)
    ).cast(MONEY)
    return (
        timelines.withColumn("previously_booked", previously_booked)
        .filter("batch_id IS NULL OR amount <> previously_booked")
        .withColumns(
            {
                f"least_{name}": F.min(name).over(preceding_window)
                for name in _BOOKING_DIMENSIONS
            }
        )
        .filter("batch_id IS NOT NULL")
        .withColumns(
            {
                name: F.expr(f"IF(released, least_{name}, {name})")
                for name in _BOOKING_DIMENSIONS
            }
        )
    )


def _to_ledger_lines(deltas: DataFrame) -> DataFrame:
    is_origin_closed = "origin_period <= arrival.closed_through"
    return deltas.selectExpr(
        "account_code",
        "claim_id AS record_id",
        f"{literal(CLAIMS.ref_type)} AS ref_type",
        "claim_id AS source_ref",
        f"{ACCOUNT_NAME} AS account_name",
        f"{ACCOUNT_CATEGORY} AS gl_category",
        *_BOOKING_DIMENSIONS,
        f"CAST(amount - previously_booked AS {MONEY}) AS amount",
        f"IF({is_origin_closed}, arrival.booking_date, coalesce(origin_date, {first_day('origin_period')})) AS posting_date",
        f"{period_of('posting_date')} AS posting_period",
        "origin_period",
        f"IF({is_origin_closed}, 'PRIOR_PERIOD_ADJ', 'LATE_ADJ') AS entry_type",
        """concat_ws('-', ref_type, claim_id, account_code, entry_type, posting_period, origin_period, batch_id)
            AS gl_id""",
        "true AS late_arrival",
        "batch_id",
        "'raw_claim_late' AS source_table",
        "arrival.source_system",
        "arrival.extract_ts",
        "arrival.booking_date",
        "previously_booked",
        "amount AS now_required",
        "report_lag_days",
    )


def arrival_log(journals: DataFrame) -> DataFrame:
    """Derive the late-arrival log from the journal lines, so it is always consistent with the ledger."""
    return journals.selectExpr(
        "batch_id",
        "source_ref AS claim_id",
        "account_code",
        "origin_period",
        "booking_date",
        f"IF({LATE_REPORTED}, 'LATE_REPORTED', 'DEVELOPMENT') AS late_type",
        "gl_category",
        "line_of_business",
        "region",
        "posting_period",
        "entry_type",
        "previously_booked",
        "now_required",
        "amount AS adjustment",
        "report_lag_days",
    )


def calculate_net_adjustments(lines: DataFrame) -> DataFrame:
    """Return the non-zero net journal amounts by claim, account and origin period."""
    journals = claim_lines(lines).filter("late_arrival")
    return (
        journals.groupBy(*_POSITION_KEY)
        .agg(F.sum("amount").alias("adjustment"))
        .filter("adjustment <> 0")
    )
