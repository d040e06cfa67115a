"""Register temporary views for the standard reports, the dashboard and their underlying tables."""

from __future__ import annotations

from collections.abc import Collection

from closebook.functions.sql import sql
from closebook.jobs import governance
from closebook.jobs.serving import analysis_data, audit_data, dashboard_data
from closebook.plans import reports
from closebook.plans.entities import ENTITIES, PARTY
from closebook.plans.governance import AccessPolicy
from closebook.sources.table import Table
from closebook.sources.warehouse import Warehouse


def register_report_views(warehouse: Warehouse) -> list[str]:
    """Create or replace the report views in this session and return their names.

    The views reference tables by name, so they reflect later writes from any session in this Spark
    application. Register them again to pick up data published by another application.
    """
    tables = {
        "fact_claim": warehouse.fact_claim,
        "fact_policy": warehouse.fact_policy,
        "fraud_triage": warehouse.fraud_triage,
        "trial_balance": warehouse.trial_balance,
        "trial_balance_by_origin": warehouse.trial_balance_by_origin,
        "late_arrival_log": warehouse.late_arrival_log,
    }
    table_refs = {name: table.expose() for name, table in tables.items()}
    for name, definition in reports.VIEWS.items():
        warehouse.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql(definition, **table_refs)}"
        )
    return list(reports.VIEWS)


def register_all_views(warehouse: Warehouse, groups: Collection[str] = ()) -> None:
    """Register all SQL views for a user who belongs to ``groups``, with the party tables masked.

    Report, dashboard and table views stay current. Audit and analysis views are point-in-time snapshots.
    """
    register_report_views(warehouse)
    governance.apply_data_protection(warehouse, groups)
    readable_tables = _get_unmasked_readable_tables(warehouse, groups)
    table_queries = {
        name: f"SELECT * FROM {table.expose()}"
        for name, table in readable_tables.items()
        if table.exists()
    }
    for name, definition in (
        table_queries | dashboard_data(warehouse, Table.expose)
    ).items():
        warehouse.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {definition}")
    visible_profiles = warehouse.spark.table("party_kyc_profile")
    for name, df in (
        audit_data(warehouse) | analysis_data(warehouse, visible_profiles)
    ).items():
        df.createOrReplaceTempView(name)


def _get_unmasked_readable_tables(
    warehouse: Warehouse, groups: Collection[str]
) -> dict[str, Table]:
    """Return the unmasked tables a user may read. Party staging tables have no masks, so they require full access."""
    protected_tables = governance.get_protected_tables(warehouse)
    tables = {
        name: table
        for name, table in warehouse.named_tables().items()
        if name not in protected_tables
    }
    has_full_access = AccessPolicy.configured(warehouse.spark).is_unlimited(groups)
    staging_tables = [
        get_table(entity.extract)
        for entity in ENTITIES.values()
        if entity is not PARTY or has_full_access
        for get_table in (
            warehouse.raw,
            warehouse.clean,
            warehouse.quarantine,
            warehouse.flagged,
        )
    ]
    return tables | {table.name.replace(".", "_"): table for table in staging_tables}
