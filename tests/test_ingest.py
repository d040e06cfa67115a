"""Tests for landing extracts, ingesting them into raw tables and auditing the load."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import ArithmeticException

from closebook.errors import GateFailed
from closebook.jobs.ingest import audit, ingest, land
from closebook.queries import expected
from closebook.queries.controls import raw_ingest_run
from closebook.run import Run
from closebook.sources.schemas import BILLING, CLAIM, PARTY, POLICY, QUOTE
from closebook.sources.table import Table
from tests.extracts import make_payment
from tests.support import assert_same_rows, bag, create_dataframe, run_duckdb, values


def test_edge_case_rows_are_ingested_unchanged_with_lineage(
    spark, warehouse, odd_extracts
):
    land(warehouse, [CLAIM], odd_extracts)
    ingest(warehouse, [CLAIM], Run.start("one"))
    source_df = CLAIM.read(spark, odd_extracts)
    raw_df = warehouse.raw(CLAIM).read()
    assert Counter(map(repr, raw_df.select(*source_df.columns).collect())) == Counter(
        map(repr, source_df.collect())
    )
    assert set(bag(raw_df, "run_id", "batch_id", "published_at IS NOT NULL")) == {
        ("one", "BASE", True)
    }

    folders = {
        (system, Path(file).parent)
        for system, file in bag(raw_df, "source_system", "source_file")
    }
    assert (
        len(folders)
        == len({system for system, _ in folders})
        == len({folder for _, folder in folders})
        == 6
    )


def test_audit_balances_for_edge_case_extracts(spark, odd_extracts):
    audit_df = raw_ingest_run(spark, odd_extracts)
    expected_rows = run_duckdb(odd_extracts, expected.statement("lossless_load_audit"))
    assert_same_rows(audit_df.drop("file_count").toArrow(), expected_rows)
    assert set(values(audit_df, "file_count")) == {6}


def capture_audited_loads(warehouse, extracts):
    with patch("closebook.jobs.ingest.audit") as mock_audit, patch(
        "closebook.jobs.ingest.log_and_gate"
    ):
        ingest(warehouse, extracts, Run.start())
    return mock_audit.call_args.args[0]


def test_audit_scans_raw_table_and_not_landing_files(warehouse, small_extracts):
    land(warehouse, [CLAIM], small_extracts)
    scanned_files = audit(capture_audited_loads(warehouse, [CLAIM])).inputFiles()
    assert set(scanned_files) == set(warehouse.raw(CLAIM).read().inputFiles())


def test_audit_metrics_observed_during_write_match_a_rescan(
    spark, warehouse, odd_extracts
):
    # Synthetic source systems and amounts. Null and empty source systems share a partition directory.
    source_systems = (None, "", "a/b=c", "süd; 'x' $y")
    amounts = (None, float("nan"), float("inf"), 0.0000005, -0.1, 2e23, 1e40)
    rows = [
        make_payment(key, amount, source_system=name)
        for key in (None, "T")
        for amount in amounts
        for name in source_systems
    ]
    land(warehouse, [PARTY, CLAIM], odd_extracts)
    warehouse.landing.land(
        BILLING.name, create_dataframe(spark, BILLING.schema, rows * 2).repartition(3)
    )
    warehouse.landing.land(
        BILLING.name,
        create_dataframe(spark, BILLING.schema, [make_payment("later", 1.0)]),
        partial=True,
    )
    warehouse.landing.land(POLICY.name, create_dataframe(spark, POLICY.schema, []))
    loads = capture_audited_loads(warehouse, [PARTY, CLAIM, BILLING, POLICY, QUOTE])
    assert bag(audit(loads)) == bag(
        audit([replace(load, reading=()) for load in loads])
    )


def test_audit_lists_all_source_systems_in_a_mixed_landing_file(spark, warehouse):
    delivery_dir = Path(warehouse.landing.root, BILLING.name, "0000000001")
    rows = [make_payment("T1", 1.0), make_payment("T2", 2.0, source_system="south")]
    create_dataframe(spark, BILLING.schema, rows).coalesce(1).write.parquet(
        str(delivery_dir / "source=north")
    )
    (delivery_dir / "_SUCCESS").touch()
    ingest(warehouse, [BILLING], Run.start())
    audit_rows = bag(
        warehouse.audit_log.read(),
        "source_systems",
        "file_count",
        "source_control_total",
        "status",
    )
    assert audit_rows == {("north,south", 1, 3, "SUCCESS"): 1}


def test_control_total_overflow_fails_the_run(spark, warehouse):
    warehouse.landing.land(
        BILLING.name,
        create_dataframe(
            spark, BILLING.schema, [make_payment("huge", 9e31)] * 3
        ).repartition(2),
    )
    with pytest.raises(ArithmeticException):
        ingest(warehouse, [BILLING], Run.start())


def test_committed_delivery_overwrites_entity_or_only_its_sources_if_partial(
    spark, warehouse
):
    def land_payments(*rows, partial=False):
        warehouse.landing.land(
            BILLING.name, create_dataframe(spark, BILLING.schema, rows), partial=partial
        )

    def read_landed_ids():
        return sorted(
            values(warehouse.landing.read(BILLING.name, BILLING.schema), "txn_id")
        )

    land_payments(
        make_payment("old", 1.0), make_payment("other", 1.0, source_system="south")
    )
    land_payments(make_payment("new", 1.0), partial=True)
    assert read_landed_ids() == ["new", "other"]

    max(Path(warehouse.landing.root, BILLING.name).glob("*/_SUCCESS")).unlink()
    assert read_landed_ids() == ["old", "other"]

    land_payments(make_payment("only", 1.0))
    assert read_landed_ids() == ["only"]


def test_empty_delivery_after_successful_load_fails_balance_check(
    spark, warehouse, small_extracts
):
    land(warehouse, [POLICY], small_extracts)
    ingest(warehouse, [POLICY], Run.start("full"))
    warehouse.landing.land(POLICY.name, create_dataframe(spark, POLICY.schema, []))
    with pytest.raises(GateFailed, match="no rows ingested"):
        ingest(warehouse, [POLICY], Run.start("empty"))
    assert warehouse.raw(POLICY).read().isEmpty()
    assert bag(warehouse.exception_log.read(), "run_id", "control_name") == {
        ("empty", "EMPTY_INGESTION"): 1
    }

    empty_run, full_run = warehouse.audit_log.read().orderBy("run_id").collect()
    assert [path.rsplit("=", 1)[1] for path in full_run.landing_paths.split(";")] == [
        "north",
        "south",
    ]
    assert empty_run.landing_paths == "" and full_run.ended_at <= empty_run.started_at
    assert (
        full_run.duration_sec
        == (full_run.ended_at - full_run.started_at).total_seconds()
        > 0
    )


def test_missing_delivery_is_logged_before_balance_check_raises(
    warehouse, small_extracts
):
    land(warehouse, [POLICY], small_extracts)
    with pytest.raises(GateFailed) as exc_info:
        ingest(warehouse, [POLICY, CLAIM, BILLING], Run.start())
    assert set(exc_info.value.failures) == {"claim BASE", "billing_transaction BASE"}
    statuses = set(bag(warehouse.audit_log.read(), "entity", "status"))
    assert statuses == {
        ("policy", "SUCCESS"),
        ("claim", "FAILED"),
        ("billing_transaction", "FAILED"),
    }
    assert bag(warehouse.exception_log.read(), "control_name") == {
        ("EMPTY_INGESTION",): 2
    }


def test_target_metrics_are_computed_from_stored_rows(
    warehouse, small_extracts, monkeypatch
):
    original_replace = Table.replace
    monkeypatch.setattr(
        Table,
        "replace",
        lambda table, df: original_replace(table, df.filter("claim_id <> 'CLM2'")),
    )
    land(warehouse, [CLAIM], small_extracts)
    with pytest.raises(GateFailed, match=r"row-count imbalance \(\+1\)"):
        ingest(warehouse, [CLAIM], Run.start())
