"""Party and producer master data tables shared by all business areas."""

from __future__ import annotations

from pyspark.sql import DataFrame


def dim_party(parties: DataFrame) -> DataFrame:
    """Build the party dimension with identity, address and KYC attributes, source system and a high-risk flag."""
    identity_columns = (
        "party_id",
        "party_type",
        "party_kind",
        "legal_name",
        "tax_id",
        "email",
        "phone",
        "date_of_birth",
    )
    address_columns = ("address_line", "city", "country", "postal_code", "region")
    return parties.selectExpr(
        *identity_columns,
        *address_columns,
        "kyc_status",
        "kyc_risk_rating",
        "source_system AS mastered_from",
        "kyc_risk_rating = 'HIGH' AS is_high_risk",
    )


def dim_producer(producers: DataFrame) -> DataFrame:
    """Build the producer dimension of brokers and agents with their commission rates."""
    return producers.select(
        "producer_id", "producer_name", "producer_type", "commission_rate", "country"
    )


def build_kyc_profile(parties: DataFrame) -> DataFrame:
    """Build each party's KYC profile. The review flag is null if no condition is true and any input is null."""
    screening_columns = (
        "kyc_status",
        "kyc_risk_rating",
        "sanctions_checked",
        "pep_flag",
    )
    review_expr = "kyc_status = 'REVIEW' OR pep_flag OR NOT sanctions_checked AS kyc_review_required"
    return parties.selectExpr(
        "party_id",
        "legal_name",
        "tax_id",
        *screening_columns,
        "country",
        "region",
        review_expr,
    )


def select_insured_attributes(parties: DataFrame) -> DataFrame:
    """Select the party attributes that are denormalized into fact tables."""
    return parties.selectExpr(
        "party_id", "legal_name AS insured_name", "kyc_risk_rating"
    )
