"""Tests for physical plan properties that affect scalability."""

from __future__ import annotations

import re

import pytest

from closebook.queries import analysis, dashboard, ledger, products, quality, reports
from tests.support import get_physical_plan, get_plan_stages

LAZY_QUERIES = (
    quality.conform_fnol,
    quality.referential_integrity,
    products.fact_claim,
    products.fact_policy,
    products.fact_quote,
    ledger.gl_detail,
    reports.actuarial_reporting,
    reports.finance_reporting,
    reports.late_arrival_summary,
    dashboard.dashboard_line_result,
    analysis.claim_ledger_reconciliation,
    analysis.control_total_bridge,
    analysis.kyc_exposure,
    analysis.loss_emergence,
    analysis.producer_profitability,
    analysis.restatement_before_after,
)


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_large_tables_avoid_broadcast_cross_join_single_partition_and_python_udfs(
    shuffling, small_extracts, query
):
    plan = get_physical_plan(query(shuffling, small_extracts))
    assert not re.findall(
        r"Broadcast\w+|CartesianProduct|SinglePartition|\w*Python\w*", plan
    )


def test_report_scans_only_required_tables_and_columns(spark, small_extracts):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = get_physical_plan(reports.finance_reporting(session, small_extracts))
    assert set(re.findall(r"raw_(\w+)\.parquet", plan)) == {
        "policy",
        "policy_fee",
        "claim",
        "claim_late",
    }
    assert "fraud_score" not in plan and "net_premium" not in plan
    assert "PushedFilters: [IsNotNull(claim_id)]" in plan


def test_fact_claim_prunes_description_column(spark, small_extracts):
    assert "description" not in get_physical_plan(
        products.fact_claim(spark, small_extracts)
    )


def test_posts_both_claim_accounts_from_single_scan(spark, small_extracts):
    assert (
        get_physical_plan(ledger.gl_detail(spark, small_extracts)).count(
            "FileScan parquet [claim_id"
        )
        == 1
    )


def test_referential_integrity_uses_separate_stage_per_entity(
    shuffling, small_extracts
):
    stages = get_plan_stages(quality.referential_integrity(shuffling, small_extracts))
    entities_per_stage = [
        sum(node.startswith("Generate stack") for node in stage) for stage in stages
    ]
    assert [count for count in entities_per_stage if count] == [1] * 7
