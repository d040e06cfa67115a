"""Queries for clean tables, quarantine tables and data quality rule results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebook.functions.sql import literal
from closebook.jobs import late_claims
from closebook.jobs.quality import (
    conform_entities,
    log_base_results,
    publish_clean_tables,
)
from closebook.operators.layout import union_all
from closebook.plans import audits, conform
from closebook.plans.batches import BASE_LOAD
from closebook.plans.book import Book
from closebook.plans.claims import AMOUNT_COLUMNS, LATE_ARRIVAL_COLUMNS
from closebook.plans.entities import (
    BASE_ENTITIES,
    BILLING,
    CLAIM,
    ENTITIES,
    FNOL,
    LATE_CLAIM,
    PARTY,
    PLAN,
    POLICY,
    POLICY_FEE,
    PRODUCER,
    QUOTE,
    TREATY,
)
from closebook.run import Run, drop_run_metadata
from closebook.session import run_concurrently
from closebook.sources.warehouse import Warehouse


def conform_party(spark: SparkSession, folder: str) -> DataFrame:
    """Return clean parties: the latest version, with standardized screening codes and a required tax ID."""
    return Book(spark, folder).clean(PARTY)


def conform_producer(spark: SparkSession, folder: str) -> DataFrame:
    """Return clean brokers and agents: the latest version, with a commission rate between 0 and 1."""
    return Book(spark, folder).clean(PRODUCER)


def conform_quote(spark: SparkSession, folder: str) -> DataFrame:
    """Return clean quotes: the latest version across source systems, with a party and a premium."""
    return Book(spark, folder).clean(QUOTE)


def conform_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Return clean policies: the latest version, with a party and a positive written premium."""
    return Book(spark, folder).clean(POLICY)


def conform_policy_fee(spark: SparkSession, folder: str) -> DataFrame:
    """Return clean fees and commissions. Negative amounts are flagged but kept."""
    return Book(spark, folder).clean(POLICY_FEE)


def conform_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Return clean billing transactions: the latest version, with a required policy ID."""
    return Book(spark, folder).clean(BILLING)


def conform_claim(spark: SparkSession, folder: str) -> DataFrame:
    """Return clean base-load claims with their report lag. Any referenced policy must also be clean."""
    return Book(spark, folder).clean(CLAIM).drop(*LATE_ARRIVAL_COLUMNS)


def conform_fnol(spark: SparkSession, folder: str) -> DataFrame:
    """Return clean first notices of loss. Quarantine cascades from policy to claim to notice."""
    return Book(spark, folder).clean(FNOL)


def conform_treaty(spark: SparkSession, folder: str) -> DataFrame:
    """Return clean reinsurance treaties: the latest version, with a ceded share between 0 and 1."""
    return Book(spark, folder).clean(TREATY)


def conform_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return clean plan lines: the latest version, with its amount in cents."""
    return Book(spark, folder).clean(PLAN)


def conform_run(spark: SparkSession, folder: str) -> DataFrame:
    """Conform all entities and return the superseded, quarantined and clean row counts for each."""
    raw_dfs = {entity: entity.extract.read(spark, folder) for entity in BASE_ENTITIES}
    return conform_entities(Warehouse.temporary(spark), raw_dfs, Run.start())


def quality_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Conform all entities and return every quarantined row with its failed rules."""
    book = Book(spark, folder)
    warehouse = Warehouse.temporary(spark)
    publish_clean_tables(
        warehouse, {entity: book.raw(entity) for entity in BASE_ENTITIES}, Run.start()
    )
    return conform.union_quarantines(
        {
            entity: warehouse.quarantine(entity.extract).read()
            for entity in BASE_ENTITIES
        }
    )


def quality_rule_results(spark: SparkSession, folder: str) -> DataFrame:
    """Log and return the evaluated and failed row counts per entity and rule."""
    book = Book(spark, folder)
    # Aggregate per entity: in a shared stage, Spark would give a large entity's join as few tasks as a small one's.
    rule_counts_df = union_all(
        conform.count_validation_results({entity: book.judged(entity)})
        for entity in BASE_ENTITIES
    )
    results_df = log_base_results(
        Warehouse.temporary(spark), rule_counts_df, BASE_ENTITIES, Run.start()
    )
    return drop_run_metadata(results_df).drop("batch_id", "description")


def quality_claim_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return every evaluated claim with its failed rules and data quality status, including invalid claims."""
    validated_df = Book(spark, folder).judged(CLAIM)
    return validated_df.select(
        "claim_id",
        "policy_id",
        "extract_ts",
        *AMOUNT_COLUMNS,
        "failed_rules",
        "dq_status",
    )


def quality_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Log and return the claim rule results for the base load and each late batch, flagging the latest run."""
    book = Book(spark, folder)
    warehouse = Warehouse.temporary(spark)
    run = Run.start()
    late_claims_df, batch_ids, _ = run_concurrently(
        spark,
        lambda: book.judged(LATE_CLAIM),
        lambda: book.batch_ids,
        lambda: log_base_results(
            warehouse,
            conform.count_validation_results({CLAIM: book.judged(CLAIM)}),
            [CLAIM],
            run,
        ),
    )
    late_claims.log_rule_results(warehouse, late_claims_df, batch_ids, run)
    latest_batch_id = [BASE_LOAD, *batch_ids][-1]
    metric_columns = ("rows_evaluated", "rows_failed", "fail_rate", "passed")
    return warehouse.quality_log.read().selectExpr(
        "batch_id AS run_id",
        "rule_id",
        "severity",
        *metric_columns,
        f"batch_id = {literal(latest_batch_id)} AS is_latest",
    )


def referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Check all foreign keys between entities, distinguishing missing parents from quarantined ones."""
    book = Book(spark, folder)
    child_dfs = {
        name: conform.get_rows_to_validate(ENTITIES[name], book.raw(ENTITIES[name]))
        for name in audits.CHILD_ENTITIES
    }
    return audits.referential_integrity(
        child_dfs,
        {name: book.judged(ENTITIES[name]) for name in audits.PARENT_ENTITIES},
    )
