"""Actuarial calculations: earned premium, incurred but not reported (IBNR) losses, and reinsurance recoveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.conversions import MONEY, money
from closebook.functions.periods import period_of
from closebook.functions.sql import sql

TREATY_DAYS = 365
DATE_BUCKET_DAYS = 19
"""About the square root of a treaty's term, which minimizes the number of date buckets and single days per term."""

BINS_PER_DOUBLING = 8


def earning_schedule(policies: DataFrame) -> DataFrame:
    """Calculate each policy's written, earned and unearned premium for every month of coverage.

    Premium is earned daily from inception up to expiry, or on the first day if there is no later
    expiry. Cumulative earned premium is rounded to cents at month end, so the months add up exactly.
    A policy without an inception date is written and earned in the null period.
    """

    def cumulative_earned_sql(days: str) -> str:
        return f"CAST(gross_written_premium * least(greatest({days}, 0), term) / term AS {MONEY})"

    return sql(
        f"""WITH terms AS (
            SELECT *, greatest(datediff(expiry_date, inception_date), 1) AS term, inception_date + (term - 1) AS ends
            FROM $policies),
        months AS (
            SELECT *, add_months(inception_date - (day(inception_date) - 1), elapsed) AS month_start
            FROM terms LATERAL VIEW explode(sequence(0, coalesce(
                12 * (year(ends) - year(inception_date)) + month(ends) - month(inception_date), 0))) AS elapsed),
        earned AS (
            SELECT *, {cumulative_earned_sql("datediff(month_start, inception_date)")} AS before,
                   {cumulative_earned_sql("coalesce(datediff(last_day(month_start), inception_date), 0) + 1")} AS after
            FROM months)
        SELECT policy_id, line_of_business, region, {period_of("month_start")} AS period,
               IF(elapsed = 0, gross_written_premium, 0) AS written_premium,
               CAST(after - before AS {MONEY}) AS earned_premium,
               CAST(gross_written_premium - after AS {MONEY}) AS unearned_premium
        FROM earned""",
        policies=policies,
    )


def aggregate_earned_premium(schedule: DataFrame) -> DataFrame:
    """Aggregate an ``earning_schedule`` by line of business, region and month."""
    sums = (
        F.sum(name).alias(name)
        for name in ("written_premium", "earned_premium", "unearned_premium")
    )
    return schedule.groupBy("line_of_business", "region", "period").agg(
        F.count("*").alias("policies"), *sums
    )


def project_chain_ladder(triangle: DataFrame) -> DataFrame:
    """Project ultimate losses per accident year of a ``loss_emergence`` triangle, using volume-weighted factors.

    The latest year in the triangle is treated as complete. A development factor defaults to 1 if no older
    year has data for it or its denominator is zero. Cost scales with lines and years, not with claims.
    """
    triangle_with_age = sql(
        "SELECT *, (SELECT max(accident_year + development_year) FROM $cells) - accident_year AS age FROM $cells",
        cells=triangle,
    )
    development_factors = sql(
        """SELECT line_of_business AS line, step, coalesce(try_divide(
                   double(sum(incurred) FILTER (WHERE step < age AND development_year <= step + 1)),
                   double(sum(incurred) FILTER (WHERE step < age AND development_year <= step))), 1) AS factor
        FROM $aged LATERAL VIEW explode(sequence(0, age)) AS step GROUP BY line_of_business, step""",
        aged=triangle_with_age,
    )
    factor_to_ultimate = F.product("factor").over(
        Window.partitionBy("line").orderBy(F.desc("step"))
    )
    return sql(
        """SELECT line_of_business, accident_year, age, reported_incurred, factor_to_ultimate,
               reported_incurred * factor_to_ultimate AS ultimate_losses,
               ultimate_losses - reported_incurred AS ibnr_reserve
        FROM (SELECT line_of_business, accident_year, age, sum(incurred) AS reported_incurred FROM $aged GROUP BY ALL)
        JOIN $steps ON line <=> line_of_business AND step = age""",
        aged=triangle_with_age,
        steps=development_factors.withColumn("factor_to_ultimate", factor_to_ultimate),
    )


def calculate_treaty_recoveries(treaties: DataFrame, claims: DataFrame) -> DataFrame:
    """Calculate each treaty's recoveries on claims in its line of business with a loss date in its 365-day term.

    A claim's layer loss is the amount above the attachment point, capped at the limit. A null or negative
    attachment point means zero; a null or negative limit means unlimited. To avoid joining treaties to
    claims, layer losses are computed as the excess over the lower bound minus the excess over the upper bound.
    """
    layers = treaties.selectExpr(
        "*",
        f"greatest({money('attachment_point')}, 0) AS bottom",
        f"IF({money('treaty_limit')} >= 0, bottom + {money('treaty_limit')}, NULL) AS top",
    )
    return sql(
        """WITH per_treaty AS (
            SELECT treaty_id, sum(IF(is_top, 0, claims)) AS claims, sum(IF(is_top, 0, exceeding)) AS exceeding,
                   sum(IF(is_top, -excess, excess)) AS losses
            FROM $excesses GROUP BY treaty_id)
        SELECT treaty_id, treaty_type, line_of_business, ceded_premium, coalesce(claims, 0) AS covered_claims,
               IF(top = bottom, 0, coalesce(exceeding, 0)) AS claims_in_layer,
               CAST(coalesce(losses, 0) AS decimal(28,2)) AS layer_losses,
               CAST(CAST(layer_losses AS decimal(27,2)) * CAST(ceded_share AS decimal(10,9)) AS decimal(28,2))
                   AS recoverable
        FROM $layers LEFT JOIN per_treaty USING (treaty_id)""",
        layers=layers,
        excesses=_aggregate_excess_losses(layers, claims),
    )


def _aggregate_excess_losses(layers: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the claim count, count above the bound and excess amount per layer bound and segment of its term.

    A term is split into full date buckets and single days, and each claim is keyed by both its bucket
    and its day. Layer bounds are sorted by amount together with the claims, so running sums give their
    totals. The windows are partitioned by narrow amount bins to avoid skew on catastrophe days.
    """
    partition_by = "line_of_business, days, first_day"
    return sql(
        f"""WITH losses AS (
            SELECT line_of_business, days, unix_date(loss_date) - pmod(unix_date(loss_date), days) AS first_day,
                   greatest(incurred_amount, 0) AS amount, count(*) AS claims, sum(incurred_amount) AS incurred
            FROM $claims LATERAL VIEW explode(array(1, {DATE_BUCKET_DAYS})) AS days
            WHERE line_of_business IS NOT NULL AND loss_date IS NOT NULL GROUP BY ALL),
        covered_days AS (
            SELECT *, unix_date(inception_date) + elapsed AS first_day, pmod(first_day, {DATE_BUCKET_DAYS}) AS place,
                   elapsed - place BETWEEN 0 AND {TREATY_DAYS - DATE_BUCKET_DAYS} AS whole_stretch
            FROM $layers LATERAL VIEW explode(sequence(0, {TREATY_DAYS - 1})) AS elapsed
            WHERE line_of_business IS NOT NULL AND inception_date IS NOT NULL),
        entries AS (
            SELECT *, NULL AS treaty_id, NULL AS is_top FROM losses
            UNION ALL
            SELECT line_of_business, IF(whole_stretch, {DATE_BUCKET_DAYS}, 1), first_day, amount, 0, 0, treaty_id, is_top
            FROM covered_days LATERAL VIEW stack(2, false, CAST(bottom AS decimal(19,2)), true, top) AS is_top, amount
            WHERE amount IS NOT NULL AND (place = 0 OR NOT whole_stretch)),
        banded AS (SELECT *, floor(log2(1 + amount) * {BINS_PER_DOUBLING}) AS band FROM entries),
        bands AS (
            SELECT {partition_by}, band, sum(claims) OVER (PARTITION BY {partition_by}) AS all_claims,
                   (sum(claims) OVER downward) - claims AS higher_claims,
                   (sum(incurred) OVER downward) - coalesce(incurred, 0) AS higher_incurred
            FROM (SELECT {partition_by}, band, sum(claims) AS claims, sum(incurred) AS incurred FROM banded GROUP BY ALL)
            WINDOW downward AS (PARTITION BY {partition_by} ORDER BY band DESC)),
        ranked AS (
            SELECT *, sum(claims) OVER downward AS near_claims, sum(incurred) OVER downward AS near_incurred
            FROM banded WINDOW downward AS (PARTITION BY {partition_by}, band ORDER BY amount DESC, treaty_id IS NULL))
        SELECT treaty_id, is_top, all_claims AS claims, higher_claims + near_claims AS exceeding,
               higher_incurred + near_incurred - exceeding * amount AS excess
        FROM ranked JOIN bands USING ({partition_by}, band) WHERE treaty_id IS NOT NULL""",
        layers=layers,
        claims=claims,
    )
