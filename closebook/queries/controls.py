"""Queries for file landing, raw ingestion and the ingestion balance audit."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from closebook.errors import GateFailed
from closebook.jobs import ingest
from closebook.operators.layout import align_to_schema
from closebook.plans.entities import BASE_ENTITIES
from closebook.run import Run
from closebook.sources import schemas
from closebook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_EXTRACTS = [entity.extract for entity in BASE_ENTITIES]

CLAIM_MOVEMENT_SCHEMA = """claim_id string, booking_date date, policy_id string, claim_status string, loss_date date,
    incurred_amount decimal(18,2), paid_amount decimal(18,2), reserve_amount decimal(18,2), report_lag_days int,
    litigation_flag boolean, late_arrival boolean, extract_ts string"""


def create_landed_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Create a temporary warehouse with all base extracts in its landing zone."""
    warehouse = Warehouse.temporary(spark)
    ingest.land(warehouse, _EXTRACTS, folder)
    return warehouse


def land_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Land every extract, one folder per source system and entity, and return the landing inventory."""
    return ingest.get_landing_inventory(
        create_landed_warehouse(spark, folder), _EXTRACTS
    )


def raw_ingest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed files into raw tables and return the audit log, even if the balance check fails."""
    warehouse = create_landed_warehouse(spark, folder)
    try:
        ingest.ingest(warehouse, _EXTRACTS, Run.start())
    except GateFailed as error:
        logger.warning("%s", error)
    return warehouse.audit_log.read().select(
        "entity",
        "source_systems",
        "file_count",
        "source_row_count",
        "target_row_count",
        "row_variance",
        "control_column",
        "source_control_total",
        "target_control_total",
        "control_total_variance",
        "status",
    )


def schema_align(spark: SparkSession, folder: str) -> DataFrame:
    """Align the late claim extract to the claim movement table's schema so it can be appended."""
    return align_to_schema(
        schemas.LATE_CLAIM.read(spark, folder), CLAIM_MOVEMENT_SCHEMA
    )
