"""Per-reader masked views of the master tables, and the column classifications that drive masking."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from closebook.functions.sql import literal
from closebook.jobs import governance, products
from closebook.operators.layout import union_all
from closebook.plans.book import Book
from closebook.plans.entities import PARTY
from closebook.plans.governance import (
    KYC_READERS,
    PII_READERS,
    SENSITIVE_COLUMNS,
    AccessPolicy,
    count_sensitive_values,
    apply_access_policy,
)
from closebook.plans.master_data import dim_party, build_kyc_profile
from closebook.run import Run
from closebook.sources.warehouse import Warehouse

REGIONAL_ACCESS = AccessPolicy(
    pii_group="privacy_office",
    kyc_group="screening_desk",
    regions={
        "desk_east": ("Europe", "Asia Pacific"),
        "desk_atlantic": ("Europe", "North America"),
        "head_office": None,
    },
)
REGIONAL_READERS = {
    "analyst": ("desk_east",),
    "officer": ("desk_atlantic", "privacy_office"),
    "screener": ("desk_east", "desk_atlantic", "screening_desk"),
    "auditor": ("head_office",),
    "visitor": ("privacy_office",),
}


def governance_run(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and protect the party tables, then return the PII columns as seen by two readers.

    ``pii_reader`` has PII access and ``other`` belongs to no group.
    """
    warehouse = Warehouse.temporary(spark)
    products.publish_parties(warehouse, Book(spark, folder).clean(PARTY), Run.start())
    governance.apply_data_protection(warehouse)
    readers = {"pii_reader": [PII_READERS], "other": []}
    reader_views = {
        reader: governance.get_masked_tables(warehouse, groups)["dim_party"]
        for reader, groups in readers.items()
    }
    return _union_reader_views(reader_views).select(
        "party_id", "reader", "legal_name", "tax_id", "email", "phone", "date_of_birth"
    )


def masked_kyc_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KYC profiles as seen by a reader with KYC access and by one with only PII access."""
    profiles = build_kyc_profile(Book(spark, folder).clean(PARTY))
    readers = {"kyc_reader": [KYC_READERS], "other": [PII_READERS]}
    return _union_reader_views(
        {
            reader: apply_access_policy(
                profiles, "party_kyc_profile", SENSITIVE_COLUMNS, groups
            )
            for reader, groups in readers.items()
        }
    )


def regional_access_run(
    spark: SparkSession,
    folder: str,
    access_policy: AccessPolicy = REGIONAL_ACCESS,
    readers: Mapping[str, Collection[str]] = REGIONAL_READERS,
) -> DataFrame:
    """Publish the party tables and return each reader's view with regional row filters and column masks applied."""
    warehouse = Warehouse.temporary(spark)
    products.publish_parties(warehouse, Book(spark, folder).clean(PARTY), Run.start())
    governance.publish_classifications(warehouse)

    def build_reader_view(groups: Collection[str]) -> DataFrame:
        tables = governance.get_masked_tables(warehouse, groups, access_policy)
        screening_df = tables["party_kyc_profile"].selectExpr(
            "party_id", "tax_id AS screening_tax_id"
        )
        return tables["dim_party"].join(screening_df, "party_id")

    combined_df = _union_reader_views(
        {reader: build_reader_view(groups) for reader, groups in readers.items()}
    )
    pii_columns = ("tax_id", "email", "phone", "date_of_birth")
    return combined_df.select(
        "reader", "party_id", "region", "legal_name", *pii_columns, "screening_tax_id"
    )


def _union_reader_views(reader_views: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.selectExpr("party_id", f"{literal(reader)} AS reader", "* EXCEPT (party_id)")
        for reader, df in reader_views.items()
    )


def column_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the sensitive column classifications and return them with each column's value count."""
    warehouse = Warehouse.temporary(spark)
    parties = Book(spark, folder).clean(PARTY)
    governance.publish_classifications(warehouse)
    tables = {
        "dim_party": dim_party(parties),
        "party_kyc_profile": build_kyc_profile(parties),
    }
    return count_sensitive_values(tables, governance.read_classifications(warehouse))
