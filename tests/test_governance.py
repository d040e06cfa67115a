"""Tests for data masking by reader group, driven by the stored classifications."""

from __future__ import annotations

from datetime import date

import pytest

from closebook.jobs.governance import (
    get_masked_tables,
    apply_data_protection,
    publish_classifications,
)
from closebook.jobs.late_claims import run_late_batch
from closebook.jobs.views import register_all_views
from closebook.operators.merge import update_where
from closebook.plans.governance import (
    KYC_READERS,
    PII_GROUP_SETTING,
    PII_READERS,
    REGIONS_SETTING,
    Classification,
)
from closebook.sources.schemas import LATE_CLAIM
from closebook.sources.warehouse import Warehouse
from tests.extracts import JANUARY, claim
from tests.support import bag, create_dataframe, values


@pytest.mark.parametrize(
    ("groups", "in_dimension", "in_profile"),
    [
        ([], "****34", "RESTRICTED"),
        ([PII_READERS], "00-1234", "RESTRICTED"),
        ([KYC_READERS], "****34", "00-1234"),
    ],
)
def test_each_group_unmasks_only_columns_with_its_tag(
    spark, loaded_root, groups, in_dimension, in_profile
):
    session = spark.newSession()
    apply_data_protection(Warehouse(session, loaded_root), groups)
    assert values(session.table("dim_party"), "tax_id") == [in_dimension]
    assert values(session.table("party_kyc_profile"), "tax_id") == [in_profile]


def test_masking_uses_stored_classifications_without_modifying_stored_data(loaded):
    publish_classifications(
        loaded, [Classification("dim_party", "legal_name", "board only", "LAST_TWO")]
    )
    apply_data_protection(loaded)
    masked_df = get_masked_tables(loaded, [PII_READERS, KYC_READERS])["dim_party"]
    assert bag(masked_df, "legal_name", "tax_id") == {("****td", "00-1234"): 1}
    assert values(loaded.dim_party.read(), "legal_name") == ["Alder Ltd"]


def test_masks_are_registered_as_sql_functions(spark, loaded):
    apply_data_protection(loaded)
    expected_by_expr = {
        "mask_personal_text('a😀b', false)": "****😀b",
        "mask_personal_text(NULL, NULL)": "****",
        "mask_personal_text('abc', true)": "abc",
        "mask_personal_date(DATE'2000-01-02', false)": None,
        "mask_personal_date(DATE'2000-01-02', true)": date(2000, 1, 2),
        "mask_screening_id(NULL, false)": "RESTRICTED",
    }
    assert list(spark.sql(f"SELECT {', '.join(expected_by_expr)}").first()) == list(
        expected_by_expr.values()
    )


@pytest.mark.parametrize(
    ("groups", "seen"),
    [
        (["east", "west", "privacy"], ["00-1234"]),
        (["board", PII_READERS], ["****34"]),
        (["south", "privacy"], []),
    ],
)
def test_group_names_and_regions_are_read_from_spark_conf(
    spark, loaded_root, groups, seen
):
    session = spark.newSession()
    session.conf.set(PII_GROUP_SETTING, "privacy")
    session.conf.set(
        REGIONS_SETTING,
        '{"east": ["Europe"], "west": ["Europe"], "south": ["europe"], "board": null}',
    )
    apply_data_protection(Warehouse(session, loaded_root), groups)
    assert values(session.table("dim_party"), "tax_id") == seen
    assert session.table("party_kyc_profile").count() == len(seen)


@pytest.mark.parametrize(("group", "seen"), [("east", ["PTY1"]), ("south", [])])
def test_kyc_exposure_filters_parties_by_reader_region(spark, loaded, group, seen):
    profiles = loaded.party_kyc_profile
    profiles.replace(
        update_where(profiles.read(), "true", {"kyc_risk_rating": "'HIGH'"})
    )
    reader_session = spark.newSession()
    reader_session.conf.set(
        REGIONS_SETTING, '{"east": ["Europe"], "south": ["Africa"]}'
    )
    register_all_views(Warehouse(reader_session, loaded.root), [group])
    assert values(reader_session.table("kyc_exposure"), "party_id") == seen


def test_report_dashboard_and_masked_views_reflect_writes_from_another_session(
    spark, loaded
):
    reader_session = spark.newSession()
    register_all_views(Warehouse(reader_session, loaded.root))
    assert reader_session.table("late_arrival_summary").isEmpty()

    run_late_batch(
        loaded,
        create_dataframe(spark, LATE_CLAIM.schema, [claim("CLM1", 140.0)]),
        JANUARY,
    )
    loaded.dim_party.replace(
        update_where(loaded.dim_party.read(), "true", {"tax_id": "'99-9977'"})
    )
    assert values(reader_session.table("late_arrival_summary"), "adjustment") == [40]
    assert values(reader_session.table("dashboard_late_kpi"), "prior_period_adj") == [
        40
    ]
    assert values(
        reader_session.table("gl_detail").filter("late_arrival"), "amount"
    ) == [40]
    assert values(reader_session.table("dim_party"), "tax_id") == ["****77"]
