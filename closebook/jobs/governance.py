"""Store sensitive column classifications and use them to mask the master data tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from closebook.functions.masks import register_mask_functions
from closebook.functions.sql import sql
from closebook.operators.layout import create_literal_df
from closebook.plans.governance import (
    SENSITIVE_COLUMNS,
    AccessPolicy,
    Classification,
    apply_access_policy,
    build_secure_view_sql,
)
from closebook.sources.table import Table
from closebook.sources.warehouse import Warehouse


def apply_data_protection(warehouse: Warehouse, groups: Collection[str] = ()) -> None:
    """Publish the default classifications if none exist, then register the masked views and mask functions."""
    if not warehouse.column_register.exists():
        publish_classifications(warehouse)
    register_masked_views(warehouse, groups)
    register_mask_functions(warehouse.spark)


def publish_classifications(
    warehouse: Warehouse, classifications: Sequence[Classification] = SENSITIVE_COLUMNS
) -> None:
    """Overwrite the stored column tags and masking rules."""
    schema = dict.fromkeys(Classification._fields, "string")
    warehouse.column_register.replace(
        create_literal_df(
            warehouse.spark, [entry._asdict() for entry in classifications], schema
        )
    )


def read_classifications(warehouse: Warehouse) -> list[Classification]:
    """Read the stored classifications, one per sensitive column."""
    return [Classification(*row) for row in warehouse.column_register.read().collect()]


def get_protected_tables(warehouse: Warehouse) -> dict[str, Table]:
    """Return the master data tables, keyed by the names used in the classifications."""
    return {
        "dim_party": warehouse.dim_party,
        "party_kyc_profile": warehouse.party_kyc_profile,
    }


def get_masked_tables(
    warehouse: Warehouse,
    groups: Collection[str] = (),
    access_policy: AccessPolicy | None = None,
) -> dict[str, DataFrame]:
    """Return the master data tables filtered and masked for ``groups``. Defaults to the session's access policy."""
    classifications, access_policy = read_classifications(
        warehouse
    ), access_policy or AccessPolicy.configured(warehouse.spark)
    tables = get_protected_tables(warehouse)
    return {
        name: apply_access_policy(
            table.read(), name, classifications, groups, access_policy
        )
        for name, table in tables.items()
    }


def register_masked_views(warehouse: Warehouse, groups: Collection[str] = ()) -> None:
    """Register filtered, masked temp views that always read the latest ``dim_party`` and ``party_kyc_profile``."""
    classifications = read_classifications(warehouse)
    access_policy = AccessPolicy.configured(warehouse.spark)
    for name, table in get_protected_tables(warehouse).items():
        statement = build_secure_view_sql(
            name, list(table.snapshot().columns), classifications, groups, access_policy
        )
        warehouse.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql(statement, rows=table.expose())}"
        )
