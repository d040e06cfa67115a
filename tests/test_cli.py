"""End-to-end CLI tests, from landing extracts to querying the warehouse."""

from __future__ import annotations

import pytest

from closebook.cli import main
from closebook.jobs.serving import analysis_data, audit_data, dashboard_data
from closebook.queries import expected
from closebook.sources import schemas
from closebook.sources.warehouse import Warehouse
from tests.support import assert_same_rows, bag, run_duckdb, values


@pytest.fixture(scope="module")
def built(spark, small_extracts, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("built"))
    for command in (
        ["land", small_extracts],
        ["load", "--reviews", small_extracts, "--sample-rows", "1"],
        [
            "late",
            small_extracts,
            "--booking-date",
            "2026-01-14",
            "--close-through",
            "2025-12",
        ],
        ["backlog", small_extracts],
        ["compact"],
    ):
        assert main(["--warehouse", root, *command], spark) == 0
    return Warehouse(spark, root)


@pytest.mark.parametrize(
    ("served", "with_sql"), [(dashboard_data, 9), (audit_data, 8), (analysis_data, 6)]
)
def test_served_datasets_match_reference_sql_on_extracts(
    built, small_extracts, served, with_sql
):
    datasets = {
        name: df
        for name, df in served(built).items()
        if expected.has_expected_sql(name)
    }
    assert len(datasets) == with_sql
    for name, df in datasets.items():
        assert_same_rows(
            df.toArrow(), run_duckdb(small_extracts, expected.statement(name))
        )


def test_reviews_option_enables_semantic_checks(built):
    assert values(built.semantic_log.read(), "rows_evaluated") == [1, 1, 1]


def test_reader_without_groups_can_query_everything_except_unmasked_parties(
    spark, built, capsys
):
    session = spark.newSession()
    assert (
        main(
            ["--warehouse", built.root, "sql", "SELECT tax_id FROM dim_party"], session
        )
        == 0
    )
    assert "****34" in capsys.readouterr().out
    views = set(values(session.sql("SHOW VIEWS"), "viewName"))
    assert {
        "finance_reporting",
        "fraud_triage",
        "dashboard_kpi",
        "ledger_history",
        "clean_claim_flagged",
    } <= views
    assert {view for view in views if "party" in view} == {
        "dim_party",
        "party_kyc_profile",
    }


def test_stream_processes_available_data_and_exits(spark, warehouse, small_extracts):
    feed_path = schemas.BILLING.path_in(small_extracts)
    assert (
        main(["--warehouse", warehouse.root, "stream", "premium", feed_path], spark)
        == 0
    )
    assert bag(
        warehouse.collected_premium.read(), "policy_id", "collected_premium"
    ) == {("POL1", 1000): 1}


def test_failed_control_returns_exit_code_one(spark, warehouse, small_extracts, caplog):
    assert main(["--warehouse", warehouse.root, "backlog", small_extracts], spark) == 1
    assert "run the base load first" in caplog.text
