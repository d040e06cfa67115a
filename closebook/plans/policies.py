"""Fact tables and summaries for policies, fees, collected premium and ceded reinsurance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.ratios import mean_of_doubles
from closebook.functions.sql import sql
from closebook.operators.joins import lookup
from closebook.plans.master_data import select_insured_attributes

COLLECTED = "txn_type IN ('PREMIUM', 'INSTALLMENT') AND status = 'SETTLED'"
"""Predicate for billing transactions that count as collected premium. Refunds are not netted off."""


def classify_policies(policies: DataFrame) -> DataFrame:
    """Add the derived ``is_inforce`` and ``policy_year`` columns."""
    return policies.selectExpr(
        "*",
        "policy_status = 'INFORCE' AS is_inforce",
        "year(inception_date) AS policy_year",
    )


def fact_policy(
    policies: DataFrame, parties: DataFrame, producers: DataFrame
) -> DataFrame:
    """Enrich each policy with insured and producer attributes, which are null when unmatched."""
    producer_lookup = producers.select("producer_id", "producer_name", "producer_type")
    with_insured_df = lookup(
        classify_policies(policies), select_insured_attributes(parties), "party_id"
    )
    enriched_df = lookup(with_insured_df, producer_lookup, "producer_id")

    id_columns = (
        "policy_id",
        "quote_id",
        "party_id",
        "producer_id",
        "line_of_business",
        "region",
    )
    coverage_columns = (
        "inception_date",
        "expiry_date",
        "sum_insured",
        "policy_limit",
        "deductible",
    )
    premium_columns = ("gross_written_premium", "net_premium", "currency")
    lookup_columns = ("insured_name", "producer_name", "producer_type")
    return enriched_df.select(
        *id_columns,
        *coverage_columns,
        *premium_columns,
        "policy_status",
        *lookup_columns,
        "is_inforce",
        "policy_year",
    )


def fact_policy_fee(fees: DataFrame, policies: DataFrame) -> DataFrame:
    """Enrich each fee with its policy's line of business and region. Unmatched fees are kept with nulls."""
    fee_columns = (
        "fee_id",
        "policy_id",
        "fee_type",
        "amount",
        "currency",
        "billed_date",
        "paid_flag",
    )
    segment_columns = ("line_of_business", "region")
    enriched_df = lookup(
        fees, policies.select("policy_id", *segment_columns), "policy_id"
    )
    return enriched_df.select(
        *fee_columns, *segment_columns, "source_system", "extract_ts"
    )


def collected_premium(billing: DataFrame) -> DataFrame:
    """Count and sum settled premium payments by policy. Policies with none are omitted."""
    payments_by_policy = billing.filter(COLLECTED).groupBy("policy_id")
    return payments_by_policy.agg(
        F.count("*").alias("transactions"), F.sum("amount").alias("collected_premium")
    )


def premium_summary(fact_policies: DataFrame, billing: DataFrame) -> DataFrame:
    """Compare written and collected premium by line of business, region and policy year.

    Payments are pre-aggregated by policy, so even a heavily skewed policy contributes one row to the join.
    """
    return sql(
        """SELECT line_of_business, region, policy_year, count(*) AS policies, count_if(is_inforce) AS inforce_policies,
               sum(gross_written_premium) AS gwp, sum(net_premium) AS net_premium,
               sum(collected_premium) AS collected_premium
        FROM $policies LEFT JOIN $collected USING (policy_id)
        GROUP BY line_of_business, region, policy_year""",
        policies=fact_policies,
        collected=collected_premium(billing),
    )


def reinsurance_ceded(treaties: DataFrame) -> DataFrame:
    """Return ceded premium and the unweighted mean ceded share by line of business and treaty type."""
    return sql(
        f"""SELECT line_of_business, treaty_type, count(*) AS treaties, sum(ceded_premium) AS ceded_premium,
               {mean_of_doubles("ceded_share", 3)} AS avg_ceded_share
        FROM $treaties GROUP BY line_of_business, treaty_type""",
        treaties=treaties,
    )
