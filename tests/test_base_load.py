"""Tests for the end-to-end base load and for the conform stage and its options."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from unittest.mock import Mock

import pytest

from closebook.errors import GateFailed
from closebook.functions.conversions import money
from closebook.jobs import finance
from closebook.jobs.base_load import LoadSettings, run_base_load
from closebook.jobs.ingest import land
from closebook.jobs.quality import conform_entities, publish_clean_tables
from closebook.jobs.semantic import SemanticSettings
from closebook.operators.rules import MEDIUM, in_range, references
from closebook.plans.chart import PREMIUMS
from closebook.plans.conform import get_latest_results, count_validation_results
from closebook.plans.entities import (
    CLAIM,
    FNOL,
    OPTIONAL_ENTITIES,
    PARTY,
    POLICY,
    Entity,
)
from closebook.plans.ledger import build_ledger_lines
from closebook.run import Run
from closebook.sources import schemas
from closebook.sources.schemas import Extract
from tests.extracts import (
    BASE_EXTRACTS,
    policy,
    make_source_row,
    make_small_book,
    write_book,
)
from tests.support import bag, create_dataframe, values

EXPECTED_FINANCE_REPORT = Counter(
    [
        ("Marine", "Europe", "2025-11", 1000, 80, 130, 0, 790, 0.13, 0.08, 0.21),
        ("Marine", "Europe", "2025-12", 0, 0, 0, 50, -50, None, None, None),
    ]
)


def test_raw_audit_quality_and_ledger_tables_share_run_id(loaded):
    for table in (
        loaded.raw(schemas.CLAIM),
        loaded.audit_log,
        loaded.quality_log,
        loaded.dim_party,
        loaded.gl_detail,
    ):
        assert set(values(table.read(), "run_id")) == {"first"}


def test_policy_quarantine_cascades_to_claims_and_fnol(loaded):
    entities = (POLICY, CLAIM, FNOL)
    quarantined = [
        bag(loaded.quarantine(entity.extract).read(), entity.key, "failed_rules")
        for entity in entities
    ]
    assert quarantined == [
        {("POL2", "CR001"): 1},
        {("CLM3", "CR003"): 1},
        {("FNL3", "DQ_fnol_claim_ref"): 1},
    ]


def test_trial_balances_match_and_periods_are_open_after_base_load(loaded):
    assert bag(loaded.trial_balance.read()) == bag(
        loaded.trial_balance_by_origin.read()
    )
    periods = set(bag(loaded.period_register.read(), "posting_period", "status"))
    assert periods == {("2025-11", "OPEN"), ("2025-12", "OPEN")}
    assert loaded.late_arrival_log.read().isEmpty()


def test_failed_balance_check_stops_downstream_stages(warehouse, small_extracts):
    land(warehouse, [schemas.POLICY], small_extracts)
    with pytest.raises(GateFailed):
        run_base_load(warehouse)
    assert (
        not warehouse.clean(schemas.POLICY).exists()
        and not warehouse.gl_detail.exists()
    )


def test_failed_run_resumes_without_duplicates_despite_semantic_check_timeout(
    warehouse, tmp_path, monkeypatch
):
    optional = {
        schemas.HEADCOUNT: [
            make_source_row(employee_id="EMP1", fte=1.5, annual_cost=70000.005)
        ],
        schemas.RESERVE_FACTOR: [make_source_row(factor_id="RF1", ldf=1.2)],
        schemas.CONFORMANCE_RULE: [make_source_row(rule_id="CR001")],
    }
    land(
        warehouse,
        [*BASE_EXTRACTS, *optional],
        write_book(tmp_path / "extracts", make_small_book() | optional),
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            finance, "publish_trial_balance", Mock(side_effect=ConnectionError)
        )
        run_base_load(warehouse, Run.start("stopped"))
    assert warehouse.gl_detail.exists() and not warehouse.trial_balance.exists()

    settings = LoadSettings(
        semantic=SemanticSettings(Mock(**{"verdicts.side_effect": TimeoutError}))
    )
    assert (
        bag(run_base_load(warehouse, Run.start("stopped"), settings))
        == EXPECTED_FINANCE_REPORT
    )
    assert bag(warehouse.spark.table("finance_reporting")) == EXPECTED_FINANCE_REPORT
    row_counts = [
        table.read().count()
        for table in (warehouse.audit_log, warehouse.quality_log, warehouse.gl_detail)
    ]
    assert row_counts == [13, 32, 5]
    assert [
        warehouse.clean(entity.extract).read().count() for entity in OPTIONAL_ENTITIES
    ] == [1, 1, 1]
    headcount_rows = bag(
        warehouse.clean(schemas.HEADCOUNT).read(), "annual_cost", "failed_rules"
    )
    assert headcount_rows == {(Decimal("70000.01"), "DQ_headcount_fte"): 1}


def test_run_without_failures_clears_quarantine_and_keeps_quality_log(spark, loaded):
    conform_entities(
        loaded,
        {POLICY: create_dataframe(spark, schemas.POLICY.schema, [policy("POL1")])},
        Run.start("another"),
    )
    assert loaded.quarantine(schemas.POLICY).read().isEmpty()
    assert bag(loaded.quality_log.read(), "run_id") == {("first",): 28, ("another",): 4}
    assert bag(get_latest_results(loaded.quality_log.read()), "run_id", "passed") == {
        ("another", True): 4
    }


def test_failing_rows_are_kept_and_flagged_when_quarantine_is_disabled(
    spark, warehouse, small_extracts
):
    raw_dfs = {
        entity: entity.extract.read(spark, small_extracts) for entity in (CLAIM, POLICY)
    }
    conform_entities(warehouse, raw_dfs, Run.start(), quarantine=False)
    dq_statuses = set(
        bag(warehouse.clean(schemas.CLAIM).read(), "claim_id", "dq_status")
    )
    assert dq_statuses == {("CLM1", "PASS"), ("CLM2", "PASS"), ("CLM3", "FAIL")}
    assert warehouse.quarantine(schemas.CLAIM).read().isEmpty()


def get_stored_entity_counts(warehouse, entities):
    def read_validated_rows(extract):
        return (
            warehouse.clean(extract)
            .read()
            .unionByName(warehouse.quarantine(extract).read())
        )

    return count_validation_results(
        {entity: read_validated_rows(entity.extract) for entity in entities}
    )


def test_validation_counts_scan_only_quarantine_tables(
    spark, warehouse, small_extracts
):
    raw_dfs = {
        entity: entity.extract.read(spark, small_extracts) for entity in (CLAIM, POLICY)
    }
    files = publish_clean_tables(warehouse, raw_dfs, Run.start()).inputFiles()
    assert {file.split("/clean/")[1].split("/")[0] for file in files} == {
        "policy_quarantine",
        "claim_quarantine",
    }


@pytest.mark.parametrize("quarantine", [True, False])
def test_counts_match_stored_rows_for_edge_case_and_empty_extracts(
    spark, warehouse, odd_extracts, quarantine
):
    raw_dfs = {
        entity: entity.extract.read(spark, odd_extracts)
        for entity in (PARTY, POLICY, CLAIM)
    }
    raw_dfs[POLICY] = raw_dfs[POLICY].union(
        create_dataframe(
            spark, schemas.POLICY.schema, [policy(None), policy("POL1")] * 2
        )
    )
    raw_dfs[FNOL] = create_dataframe(spark, schemas.FNOL.schema, [])
    counts_df = publish_clean_tables(
        warehouse, raw_dfs, Run.start(), quarantine=quarantine
    )
    assert bag(counts_df) == bag(get_stored_entity_counts(warehouse, raw_dfs))


def test_validation_counts_handle_many_non_blocking_rules_and_duplicate_rule_ids(
    spark, warehouse
):
    schema = "score_id string, score bigint, source_system string, extract_ts string"
    warning_rules = [
        in_range("score", minimum, None, f"LEAST_{minimum // 2}", MEDIUM)
        for minimum in range(1, 40)
    ]
    entity = Entity(
        Extract("score", "score_id", schema),
        checks=(*warning_rules, in_range("score", None, 45, "LEAST_19")),
    )
    scores_df = create_dataframe(
        spark,
        schema,
        [make_source_row(score_id=f"S{score}", score=score) for score in range(50)],
    )
    counts_df = publish_clean_tables(warehouse, {entity: scores_df}, Run.start())
    assert bag(counts_df) == bag(get_stored_entity_counts(warehouse, [entity]))
    assert sum(values(counts_df, "row_count")) == 50


def test_new_entity_requires_only_a_declaration(spark, loaded):
    schema = "recovery_id string, claim_id string, amount double, source_system string, extract_ts string"
    recovery = Entity(
        Extract("recovery", "recovery_id", schema),
        conversions={"amount": money},
        checks=(references("claim_id", "claim"), in_range("amount", 0)),
    )
    valid = make_source_row(recovery_id="R1", claim_id="CLM1", amount=1.0)
    orphan = make_source_row(recovery_id="R2", claim_id="CLM3", amount=1.0)
    summary_df = conform_entities(
        loaded,
        {recovery: create_dataframe(spark, schema, [valid, valid, orphan])},
        Run.start(),
    )
    assert bag(summary_df) == {("recovery", 3, 1, 1, 1, 0, 1): 1}


def test_only_positive_premiums_are_posted_when_quarantine_is_disabled(
    spark, warehouse
):
    rows = [
        policy(f"POL{amount}", gross_written_premium=amount)
        for amount in (9.0, 0.0, -5.0, None)
    ]
    conform_entities(
        warehouse,
        {POLICY: create_dataframe(spark, schemas.POLICY.schema, rows)},
        Run.start(),
        quarantine=False,
    )
    assert values(
        build_ledger_lines(PREMIUMS, warehouse.clean(schemas.POLICY).read()), "amount"
    ) == [9]
