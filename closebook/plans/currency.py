"""Convert booked balances to USD using monthly exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from closebook.functions.conversions import trimmed_code
from closebook.functions.sql import literal, sql
from closebook.operators.versions import first_per_key

_MONTH_PATTERN = literal(r"\A[0-9]{4}-(0[1-9]|1[0-2])\z")


def get_monthly_rates(published_rates: DataFrame) -> DataFrame:
    """Return the latest valid rate per non-USD currency and month, to six decimals. The highest ID breaks ties."""
    valid_rates = published_rates.selectExpr(
        "rate_id",
        "published_on",
        f"{trimmed_code('currency')} AS rate_currency",
        "trim(period) AS rate_period",
        "try_cast(usd_rate AS decimal(12,6)) AS usd_rate",
    ).filter(
        f"usd_rate > 0 AND rate_period RLIKE {_MONTH_PATTERN} AND rate_currency <> 'USD'"
    )
    return first_per_key(
        valid_rates,
        "rate_currency",
        "published_on DESC, rate_id DESC",
        within=["rate_period"],
    )


def convert_to_usd(balances: DataFrame, rates: DataFrame) -> DataFrame:
    """As-of join each balance to the latest rate at or before its posting period and add its USD value.

    A non-USD balance gets a null USD value if its period is null or precedes the currency's first rate.
    """
    return sql(
        f"""WITH valid AS (
            SELECT *, lead(rate_period) OVER (PARTITION BY rate_currency ORDER BY rate_period) AS next_period
            FROM $rates),
        rated AS (
            SELECT balances.*, rate_period, IF({trimmed_code("currency")} = 'USD', 1BD, usd_rate) AS usd_rate
            FROM $balances balances LEFT JOIN valid ON {trimmed_code("currency")} = rate_currency
                AND posting_period >= rate_period AND (posting_period < next_period OR next_period IS NULL))
        SELECT *, CAST(CAST(balance AS decimal(25,2)) * usd_rate AS decimal(28,2)) AS balance_usd FROM rated""",
        balances=balances,
        rates=rates,
    )
