"""Publish master data and the underwriting, policy and claim fact tables from clean rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from closebook.plans import claims, master_data, policies, underwriting
from closebook.run import Run
from closebook.session import run_concurrently
from closebook.sources.warehouse import Warehouse


def publish_parties(warehouse: Warehouse, parties: DataFrame, run: Run) -> None:
    """Overwrite the party dimension and the KYC profiles."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.dim_party.replace(run.stamp(master_data.dim_party(parties))),
        lambda: warehouse.party_kyc_profile.replace(
            run.stamp(master_data.build_kyc_profile(parties))
        ),
    )


def publish_master_data(
    warehouse: Warehouse, parties: DataFrame, producers: DataFrame, run: Run
) -> None:
    """Overwrite the party tables and the producer dimension."""
    run_concurrently(
        warehouse.spark,
        lambda: publish_parties(warehouse, parties, run),
        lambda: warehouse.dim_producer.replace(
            run.stamp(master_data.dim_producer(producers))
        ),
    )


def publish_underwriting(
    warehouse: Warehouse, fact_quotes: DataFrame, run: Run
) -> None:
    """Overwrite the quote fact table and rebuild the risk appetite summary from the stored rows."""
    stored_df = warehouse.fact_quote.replace(run.stamp(fact_quotes))
    warehouse.risk_appetite_summary.replace(
        run.stamp(underwriting.summarize_risk_appetite(stored_df))
    )


def publish_policies(
    warehouse: Warehouse, fact_policies: DataFrame, billing: DataFrame, run: Run
) -> None:
    """Overwrite the policy fact table and rebuild the written and collected premium summary from the stored rows."""
    stored_df = warehouse.fact_policy.replace(run.stamp(fact_policies))
    warehouse.premium_summary.replace(
        run.stamp(policies.premium_summary(stored_df, billing))
    )


def publish_fees(warehouse: Warehouse, fact_fees: DataFrame, run: Run) -> DataFrame:
    """Overwrite the fee fact table and return the stored rows."""
    return warehouse.fact_policy_fee.replace(run.stamp(fact_fees))


def publish_policy_book(
    warehouse: Warehouse,
    fact_policies: DataFrame,
    fact_fees: DataFrame,
    billing: DataFrame,
    run: Run,
) -> None:
    """Overwrite the policy and fee fact tables and the premium summary."""
    run_concurrently(
        warehouse.spark,
        lambda: publish_policies(warehouse, fact_policies, billing, run),
        lambda: publish_fees(warehouse, fact_fees, run),
    )


def publish_claims_book(warehouse: Warehouse, fact_claims: DataFrame, run: Run) -> None:
    """Overwrite the claim fact table and rebuild the fraud triage table from the stored rows."""
    stored_df = warehouse.fact_claim.replace(run.stamp(fact_claims))
    warehouse.fraud_triage.replace(run.stamp(claims.fraud_triage(stored_df)))
