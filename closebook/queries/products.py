"""Queries for master data and the underwriting, policy and claim fact tables, as of the base load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebook.jobs import products
from closebook.operators.sampling import sample_rows
from closebook.plans import claims, identity, master_data, policies, underwriting
from closebook.plans.book import Book
from closebook.plans.entities import BILLING, CLAIM, PARTY, PRODUCER, QUOTE, TREATY
from closebook.run import Run, drop_run_metadata
from closebook.sources.warehouse import Warehouse


def master_data_run(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the party, producer and screening master tables, and return the party dimension."""
    book = Book(spark, folder)
    warehouse = Warehouse.temporary(spark)
    products.publish_master_data(
        warehouse, book.clean(PARTY), book.clean(PRODUCER), Run.start()
    )
    return drop_run_metadata(warehouse.dim_party.read())


def dim_producer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the producer dimension: brokers and agents with their commission rates."""
    return master_data.dim_producer(Book(spark, folder).clean(PRODUCER))


def party_kyc_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each party's KYC profile, flagging those that need a compliance review."""
    return master_data.build_kyc_profile(Book(spark, folder).clean(PARTY))


def party_golden_match(spark: SparkSession, folder: str) -> DataFrame:
    """Assign one golden ID to each group of parties transitively linked by tax ID or email address."""
    return identity.assign_golden_ids(Book(spark, folder).clean(PARTY))


def fact_quote(spark: SparkSession, folder: str) -> DataFrame:
    """Return quotes enriched with the insured party, bound flag, rate on line and price adequacy."""
    book = Book(spark, folder)
    return underwriting.fact_quote(book.clean(QUOTE), book.clean(PARTY))


def underwriting_run(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the quote fact table and the risk appetite summary, and return the summary."""
    warehouse = Warehouse.temporary(spark)
    products.publish_underwriting(warehouse, fact_quote(spark, folder), Run.start())
    return drop_run_metadata(warehouse.risk_appetite_summary.read())


def fact_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Return written policies enriched with the insured party, producer, in-force flag and policy year."""
    return Book(spark, folder).fact_policy


def fact_policy_fee(spark: SparkSession, folder: str) -> DataFrame:
    """Return fees and commissions enriched with the policy's line of business and region."""
    return Book(spark, folder).fact_policy_fee.drop("source_system", "extract_ts")


def collected_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate settled premium payments per policy, including payments for unknown policies."""
    return policies.collected_premium(Book(spark, folder).clean(BILLING))


def policy_book_run(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the policy and fee facts and the summary of written and collected premium; return the summary."""
    book = Book(spark, folder)
    warehouse = Warehouse.temporary(spark)
    products.publish_policy_book(
        warehouse,
        book.fact_policy,
        book.fact_policy_fee,
        book.clean(BILLING),
        Run.start(),
    )
    return drop_run_metadata(warehouse.premium_summary.read())


def reinsurance_ceded(spark: SparkSession, folder: str) -> DataFrame:
    """Return ceded premium and the mean ceded share by line of business and treaty type."""
    return policies.reinsurance_ceded(Book(spark, folder).clean(TREATY))


def fact_claim(spark: SparkSession, folder: str) -> DataFrame:
    """Return claims enriched with first notice of loss, insured party, open flag, accident year and severity band."""
    return Book(spark, folder).fact_claim.drop(*claims.LATE_ARRIVAL_COLUMNS)


def claims_book_run(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the claim fact table and the fraud triage list, and return the list."""
    warehouse = Warehouse.temporary(spark)
    products.publish_claims_book(warehouse, Book(spark, folder).fact_claim, Run.start())
    return drop_run_metadata(warehouse.fraud_triage.read())


def open_claim_sample(
    spark: SparkSession, folder: str, size: int = 60, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of open claims for a claim file review."""
    open_claims_df = Book(spark, folder).clean(CLAIM).filter(claims.IS_OPEN)
    candidates_df = open_claims_df.select(
        "claim_id",
        "policy_id",
        "line_of_business",
        "claim_status",
        *claims.AMOUNT_COLUMNS,
    )
    return sample_rows(candidates_df, "claim_id", size, seed)
