"""Base load job: ingest and validate landed extracts, then build the fact tables, ledger and reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame

from closebook.jobs import finance, governance, ingest, products, quality
from closebook.jobs.batch_status import require_no_stream_postings
from closebook.jobs.semantic import SemanticSettings, run_semantic_checks
from closebook.jobs.views import register_report_views
from closebook.plans import claims, ledger, policies, reports, underwriting
from closebook.plans.conform import Tables
from closebook.plans.entities import (
    BASE_ENTITIES,
    BILLING,
    CLAIM,
    FNOL,
    OPTIONAL_ENTITIES,
    PARTY,
    POLICY,
    POLICY_FEE,
    PRODUCER,
    QUOTE,
    TREATY,
    Entity,
)
from closebook.run import Run
from closebook.session import run_concurrently
from closebook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadSettings:
    """Scope and validation settings for a base load.

    ``optional_entities`` are loaded in addition to the ten base entities if they have landed data.
    ``tolerance`` is the relative difference allowed in a control total without a warning. ``quarantine``
    enables quarantining of invalid rows. ``semantic`` enables the non-blocking semantic checks.
    """

    optional_entities: Sequence[Entity] = OPTIONAL_ENTITIES
    tolerance: Decimal = Decimal(0)
    quarantine: bool = True
    semantic: SemanticSettings | None = None


def run_base_load(
    warehouse: Warehouse, run: Run | None = None, settings: LoadSettings | None = None
) -> DataFrame:
    """Rebuild the warehouse from landed extracts and return the finance report.

    A failed balance check aborts the run before any data is conformed. Each table is updated atomically,
    so an interrupted job is safe to rerun. The rebuilt ledger has no adjustment journals: call
    ``rebook_landed_batches`` afterwards if late batches had been posted. The load is rejected if the
    journal stream has posted to the ledger, because those journals would not be replayed.
    """
    require_no_stream_postings(warehouse, "a base load")
    run, settings = run or Run.start(), settings or LoadSettings()
    landed_optional = [
        entity
        for entity in settings.optional_entities
        if warehouse.landing.has_landed(entity.name)
    ]
    entities = [*BASE_ENTITIES, *landed_optional]

    warehouse.create()
    raw_by_extract = ingest.ingest(
        warehouse, [entity.extract for entity in entities], run, settings.tolerance
    )
    logger.info("run %s passed the balance gate", run.id)

    raw_tables = {entity: raw_by_extract[entity.extract] for entity in entities}
    quality_counts = quality.publish_clean_tables(
        warehouse, raw_tables, run, quarantine=settings.quarantine
    )
    logger.info("run %s conformed %d entities", run.id, len(entities))

    clean_tables = {
        entity: warehouse.clean(entity.extract).read() for entity in entities
    }
    run_concurrently(
        warehouse.spark,
        lambda: _load_fees_and_finance(warehouse, clean_tables, run),
        lambda: _load_claims_book(warehouse, clean_tables, run),
        lambda: _load_policy_book(warehouse, clean_tables, run),
        lambda: _load_underwriting(warehouse, clean_tables, run),
        lambda: _load_master_data(warehouse, clean_tables, run),
        lambda: quality.log_base_results(warehouse, quality_counts, entities, run),
        lambda: run_semantic_checks(
            warehouse,
            lambda check: check.subjects(clean_tables.get),
            settings.semantic,
            run,
        ),
    )
    register_report_views(warehouse)
    logger.info("run %s published the book", run.id)
    return reports.finance(warehouse.trial_balance.read())


def _load_master_data(warehouse: Warehouse, clean_tables: Tables, run: Run) -> None:
    products.publish_master_data(
        warehouse, clean_tables[PARTY], clean_tables[PRODUCER], run
    )
    governance.apply_data_protection(warehouse)


def _load_underwriting(warehouse: Warehouse, clean_tables: Tables, run: Run) -> None:
    products.publish_underwriting(
        warehouse,
        underwriting.fact_quote(clean_tables[QUOTE], clean_tables[PARTY]),
        run,
    )


def _load_policy_book(warehouse: Warehouse, clean_tables: Tables, run: Run) -> None:
    fact_policy_df = policies.fact_policy(
        clean_tables[POLICY], clean_tables[PARTY], clean_tables[PRODUCER]
    )
    products.publish_policies(warehouse, fact_policy_df, clean_tables[BILLING], run)


def _load_claims_book(warehouse: Warehouse, clean_tables: Tables, run: Run) -> None:
    fact_claim_df = claims.fact_claim(
        clean_tables[CLAIM],
        claims.first_notices(clean_tables[FNOL]),
        clean_tables[PARTY],
    )
    products.publish_claims_book(warehouse, fact_claim_df, run)


def _load_fees_and_finance(
    warehouse: Warehouse, clean_tables: Tables, run: Run
) -> None:
    fees_df = products.publish_fees(
        warehouse,
        policies.fact_policy_fee(clean_tables[POLICY_FEE], clean_tables[POLICY]),
        run,
    )
    finance.publish_finance(
        warehouse,
        ledger.base_ledger(clean_tables[POLICY], fees_df, clean_tables[CLAIM]),
        clean_tables[TREATY],
        run,
    )
