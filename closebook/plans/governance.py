"""Sensitive column classifications, column masking and row-level security."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from closebook.functions.masks import MASKS
from closebook.functions.sql import literal, is_in, sql
from closebook.operators.layout import union_all

PII_READERS = "pii_readers"
KYC_READERS = "kyc_readers"

PII_GROUP_SETTING = "spark.closebook.access.piiGroup"
KYC_GROUP_SETTING = "spark.closebook.access.kycGroup"
REGIONS_SETTING = "spark.closebook.access.regions"


@dataclass(frozen=True)
class AccessPolicy:
    """Defines which groups can read PII and KYC identifiers, and which regions each group can access.

    If ``regions`` is unset, no row filter applies. Otherwise a user can access the union of their groups'
    regions. A group mapped to ``None`` can access all rows, including those with a null region.
    """

    pii_group: str = PII_READERS
    kyc_group: str = KYC_READERS
    regions: Mapping[str, Sequence[str] | None] | None = None

    @classmethod
    def configured(cls, spark: SparkSession) -> AccessPolicy:
        """From the session's settings. The regions are JSON, such as ``{"north": ["Europe"], "board": null}``."""
        groups = spark.conf.get(PII_GROUP_SETTING, PII_READERS), spark.conf.get(
            KYC_GROUP_SETTING, KYC_READERS
        )
        return cls(*groups, json.loads(spark.conf.get(REGIONS_SETTING, "null")))

    def unlocks(self, tag: str, groups: Collection[str]) -> bool:
        """Return whether a member of ``groups`` can read columns with this tag unmasked. False for unknown tags."""
        return {"pii": self.pii_group, "kyc": self.kyc_group}.get(tag) in set(groups)

    def visible_regions(self, groups: Collection[str]) -> list[str] | None:
        """Return the regions a member of ``groups`` can access, or ``None`` if unrestricted."""
        grants = (
            [None]
            if self.regions is None
            else [self.regions.get(group, ()) for group in groups]
        )
        return (
            None
            if None in grants
            else sorted({region for regions in grants for region in regions})
        )

    def is_unlimited(self, groups: Collection[str]) -> bool:
        """Return whether a member of ``groups`` can read all rows with both PII and KYC columns unmasked."""
        return (
            self.unlocks("pii", groups)
            and self.unlocks("kyc", groups)
            and self.visible_regions(groups) is None
        )


class Classification(NamedTuple):
    """A sensitive column's classification. Without ``mask_name``, the column is tagged but never masked."""

    table_name: str
    column_name: str
    tag: str
    mask_name: str | None = None


SENSITIVE_COLUMNS = (
    Classification("dim_party", "tax_id", "pii", "LAST_TWO"),
    Classification("dim_party", "email", "pii", "LAST_TWO"),
    Classification("dim_party", "phone", "pii", "LAST_TWO"),
    Classification("dim_party", "date_of_birth", "pii", "NO_DATE"),
    Classification("party_kyc_profile", "tax_id", "kyc", "RESTRICTED"),
    Classification("party_kyc_profile", "kyc_status", "kyc"),
    Classification("party_kyc_profile", "kyc_risk_rating", "kyc"),
    Classification("party_kyc_profile", "pep_flag", "kyc"),
)


def build_secure_view_sql(
    table_name: str,
    columns: Sequence[str],
    classifications: Iterable[Classification],
    groups: Collection[str],
    policy: AccessPolicy,
) -> str:
    """Build a query over ``$rows`` that applies the column masks and region filter for a member of ``groups``."""
    masks = {
        entry.column_name: MASKS[entry.mask_name]
        for entry in classifications
        if entry.table_name == table_name
        and entry.mask_name
        and not policy.unlocks(entry.tag, groups)
    }
    select_list = ", ".join(
        f"{masks[name](name)} AS {name}" if name in masks else name for name in columns
    )
    regions = policy.visible_regions(groups)
    return f"SELECT {select_list} FROM $rows WHERE {'true' if regions is None else is_in('region', regions)}"


def apply_access_policy(
    df: DataFrame,
    table_name: str,
    classifications: Iterable[Classification],
    groups: Collection[str] = (),
    policy: AccessPolicy = AccessPolicy(),
) -> DataFrame:
    """Apply the column masks and region filter for a member of ``groups``."""
    return sql(
        build_secure_view_sql(table_name, df.columns, classifications, groups, policy),
        rows=df,
    )


def count_sensitive_values(
    tables: Mapping[str, DataFrame], classifications: Collection[Classification]
) -> DataFrame:
    """Count total and non-null rows per classified column in one scan per table, without exposing any values."""
    output_columns = ", ".join([*Classification._fields, "total_rows", "filled_rows"])

    def count_table_values(table_name: str) -> DataFrame:
        stack_rows = [
            f"{', '.join(map(literal, entry))}, count(*), count({entry.column_name})"
            for entry in classifications
            if entry.table_name == table_name
        ]
        return tables[table_name].selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({output_columns})"
        )

    return union_all(
        map(
            count_table_values,
            dict.fromkeys(entry.table_name for entry in classifications),
        )
    )
