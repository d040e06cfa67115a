"""Quote pricing and conversion metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from closebook.functions.ratios import mean, mean_of_doubles, ratio, ratio_to_double
from closebook.functions.sql import sql
from closebook.operators.joins import lookup
from closebook.plans.master_data import select_insured_attributes


def fact_quote(quotes: DataFrame, parties: DataFrame) -> DataFrame:
    """Enrich each quote with insured attributes, the bound flag, rate on line and price adequacy."""
    id_columns = (
        "quote_id",
        "party_id",
        "insured_name",
        "producer_id",
        "line_of_business",
        "region",
        "industry_sector",
    )
    pricing_columns = (
        "sum_insured",
        "requested_limit",
        "deductible",
        "risk_score",
        "tech_price",
        "premium_quoted",
    )
    detail_columns = ("quote_status", "quote_date", "underwriter", "currency")
    return lookup(quotes, select_insured_attributes(parties), "party_id").selectExpr(
        *id_columns,
        *pricing_columns,
        *detail_columns,
        "kyc_risk_rating",
        "quote_status = 'BOUND' AS is_bound",
        f"{ratio_to_double('premium_quoted', 'requested_limit', 6)} AS rate_on_line",
        f"{ratio_to_double('premium_quoted', 'tech_price', 4)} AS price_adequacy",
    )


def summarize_risk_appetite(fact_quotes: DataFrame) -> DataFrame:
    """Summarize quote volume, risk, pricing and hit ratio by line of business and region."""
    return sql(
        f"""SELECT line_of_business, region, count(*) AS quotes, count_if(is_bound) AS bound,
               {mean("CAST(risk_score AS decimal(19,0))", 1)} AS avg_risk_score,
               {mean_of_doubles("price_adequacy", 3)} AS avg_price_adequacy,
               sum(premium_quoted) FILTER (WHERE is_bound) AS bound_premium,
               {ratio("count_if(is_bound)", "count(*)", 3)} AS hit_ratio
        FROM $quotes GROUP BY line_of_business, region""",
        quotes=fact_quotes,
    )
