"""Queries that run each streaming job until all files of its extract are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebook.jobs import finance
from closebook.plans.book import Book
from closebook.plans.claims import LATE_ARRIVAL_COLUMNS
from closebook.plans.conform import Parents
from closebook.plans.entities import BILLING, CLAIM, ENTITIES, LATE_CLAIM, Entity
from closebook.plans.journals import calculate_net_adjustments
from closebook.run import Run, drop_run_metadata
from closebook.session import run_concurrently
from closebook.sources.scratch import materialize
from closebook.sources.warehouse import Warehouse
from closebook.streaming import billing, ingest, journals, quality
from closebook.streaming.feed import Feed


def _materialize_parent_ids(book: Book, entity: Entity) -> Parents:
    """Materialize the IDs of an entity's clean parents to avoid recomputing them in every micro-batch."""
    return {
        name: materialize(df.select(ENTITIES[name].key))
        for name, df in book.parents(entity).items()
    }


def stream_raw_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the billing extract into its raw table and return daily totals by source system."""
    warehouse = Warehouse.temporary(spark)
    feed = Feed(BILLING.extract.path_in(folder))
    ingest.start_raw_ingest(
        warehouse, BILLING.extract, feed, Run.start()
    ).awaitTermination()
    return ingest.aggregate_daily_totals(
        BILLING.extract, warehouse.raw(BILLING.extract).read()
    )


def stream_claim_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Stream claim versions into the clean and quarantine tables, and return the clean table."""
    warehouse = Warehouse.temporary(spark)
    feed = Feed(CLAIM.extract.path_in(folder))
    parent_ids = _materialize_parent_ids(Book(spark, folder), CLAIM)
    quality.start_conform(
        warehouse, CLAIM, feed, parent_ids, Run.start()
    ).awaitTermination()
    return drop_run_metadata(warehouse.clean(CLAIM.extract).read()).drop(
        *LATE_ARRIVAL_COLUMNS, "failed_rules", "dq_status", "batch_id"
    )


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every streamed claim row and return rule failure rates by extract month."""
    warehouse = Warehouse.temporary(spark)
    feed = Feed(CLAIM.extract.path_in(folder))
    parent_ids = _materialize_parent_ids(Book(spark, folder), CLAIM)
    quality.start_monitor(
        warehouse, CLAIM, feed, parent_ids, Run.start()
    ).awaitTermination()
    return drop_run_metadata(warehouse.rule_monitor(CLAIM.extract).read())


def stream_late_journals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream late claims into a ledger seeded with the base claims, and return the net journal adjustments."""
    book = Book(spark, folder)
    warehouse = Warehouse.temporary(spark)
    run = Run.start()
    parent_ids, _ = run_concurrently(
        spark,
        lambda: _materialize_parent_ids(book, LATE_CLAIM),
        lambda: finance.publish_ledger(warehouse, book.base_claim_lines, run),
    )
    journals.start_late_journals(
        warehouse, Feed(LATE_CLAIM.extract.path_in(folder)), parent_ids, run
    ).awaitTermination()
    return calculate_net_adjustments(warehouse.gl_detail.read())


def stream_collected_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Stream billing transactions into running totals, and return the premium collected per policy."""
    warehouse = Warehouse.temporary(spark)
    feed = Feed(BILLING.extract.path_in(folder))
    billing.start_collected_premium(warehouse, feed, Run.start()).awaitTermination()
    return warehouse.collected_premium.read().select(
        "policy_id", "transactions", "collected_premium"
    )
