"""Tests for the late-claims job on a persisted warehouse: outputs, batch rejection and failure recovery."""

from __future__ import annotations

import shutil
from collections import Counter
from datetime import date
from unittest.mock import Mock

import pytest

from closebook.errors import (
    BatchRejectedError,
    ClosedPeriodViolationError,
    GateFailed,
    MissingTablesError,
)
from closebook.jobs import finance, late_claims
from closebook.jobs.late_claims import (
    compact_tables,
    rebook_landed_batches,
    run_late_batch,
    run_late_batches,
)
from closebook.jobs.periods import close_periods
from closebook.operators.merge import update_where
from closebook.plans import journals, ledger
from closebook.plans.batches import Batch, list_batches
from closebook.plans.ledger import AUDIT_DEFAULTS, BOOKED, RESTATED
from closebook.queries import expected
from closebook.run import Run, drop_run_metadata
from closebook.sources.buckets import read_buckets
from closebook.sources.schemas import CLAIM, LATE_CLAIM, POLICY
from closebook.sources.table import Table
from closebook.sources.warehouse import Warehouse
from tests.extracts import APRIL, FEBRUARY, JANUARY, LATE_JANUARY, claim
from tests.support import assert_same_rows, bag, create_dataframe, run_duckdb, values

BATCHES = [Batch.on(JANUARY), Batch.on(FEBRUARY)]
FIRST, SECOND = (batch.id for batch in BATCHES)


@pytest.fixture(scope="module")
def late_rows(spark, small_extracts):
    return LATE_CLAIM.read(spark, small_extracts)


@pytest.fixture(scope="module")
def undisturbed(spark, loaded_root, late_rows, tmp_path_factory):
    """Baseline warehouse with both batches applied to the small dataset. Tests must treat it as read-only."""
    warehouse = Warehouse(
        spark,
        str(
            shutil.copytree(
                loaded_root, tmp_path_factory.mktemp("booked") / "warehouse"
            )
        ),
    )
    run_late_batches(warehouse, late_rows, BATCHES, Run.start())
    return warehouse


@pytest.fixture
def booked(warehouse, undisturbed):
    shutil.copytree(undisturbed.root, warehouse.root)
    return warehouse


@pytest.fixture(scope="module")
def undisturbed_content(undisturbed):
    return content(undisturbed)


def content(warehouse):
    """Return the job's output rows by table name, excluding timing, file path and run metadata columns."""
    tables = [
        layer(CLAIM) for layer in (warehouse.raw, warehouse.clean, warehouse.quarantine)
    ]
    tables += [
        warehouse.fact_claim,
        warehouse.fraud_triage,
        warehouse.audit_log,
        warehouse.quality_log,
    ]
    tables += [
        warehouse.gl_detail,
        warehouse.late_arrival_log,
        warehouse.period_register,
    ]
    tables += [warehouse.trial_balance, warehouse.trial_balance_by_origin]
    volatile_columns = (
        "source_file",
        "landing_paths",
        "started_at",
        "ended_at",
        "duration_sec",
        "closed_at",
    )
    table_dfs = {
        table.name: drop_run_metadata(table.read()).drop(*volatile_columns)
        for table in tables
    }
    return {name: bag(df, *sorted(df.columns)) for name, df in table_dfs.items()}


def test_posts_only_deltas_and_redirects_closed_periods_to_booking_period(undisturbed):
    log = undisturbed.late_arrival_log.read()
    assert bag(
        log,
        "batch_id",
        "claim_id",
        "account_code",
        "origin_period",
        "posting_period",
        "adjustment",
    ) == Counter(
        [
            (FIRST, "CLM1", "5000", "2025-11", "2026-01", 40),
            (FIRST, "CLM1", "5100", "2025-12", "2026-01", -50),
            (FIRST, "CLM91", "5000", "2019-03", "2026-01", 70),
            (FIRST, "CLM91", "5100", "2026-01", "2026-01", 5),
            (SECOND, "CLM1", "5000", "2025-11", "2026-02", -140),
            (SECOND, "CLM1", "5000", "2025-10", "2026-02", 140),
        ]
    )


def test_updates_claim_facts_and_triage_and_quarantines_invalid_rows(undisturbed):
    facts = set(
        bag(
            undisturbed.fact_claim.read(),
            "claim_id",
            "paid_amount",
            "channel",
            "booking_date",
        )
    )
    assert facts == {
        ("CLM1", 140, "PHONE", FEBRUARY),
        ("CLM2", 30, None, None),
        ("CLM91", 70, None, JANUARY),
    }
    assert values(undisturbed.fraud_triage.read(), "claim_id") == ["CLM91"]
    quarantined = bag(undisturbed.quarantine(CLAIM).read(), "batch_id", "claim_id")
    assert quarantined == Counter([("BASE", "CLM3"), (FIRST, "CLM2"), (FIRST, None)])


def test_both_trial_balances_match_full_rebuild(undisturbed):
    for table, period in (
        (undisturbed.trial_balance, BOOKED),
        (undisturbed.trial_balance_by_origin, RESTATED),
    ):
        rebuilt = ledger.trial_balance(undisturbed.gl_detail.read(), period)
        assert bag(table.read(), *rebuilt.columns) == bag(rebuilt)


def test_batch_writes_only_affected_claims_and_periods(undisturbed, loaded):
    for name in ("gl_detail", "fact_claim", "trial_balance", "trial_balance_by_origin"):
        assert (
            undisturbed.named_tables()[name].snapshot().base
            == loaded.named_tables()[name].snapshot().base
        )
    assert values(
        undisturbed.fact_claim.snapshot().read_parts([SECOND]), "claim_id"
    ) == ["CLM1"]
    restated = undisturbed.trial_balance_by_origin.snapshot().read_parts([SECOND])
    assert set(values(restated, RESTATED)) == {"2025-10", "2025-11"}


def test_all_ledger_versions_remain_readable(undisturbed):
    assert [
        finance.ledger_as_of(undisturbed, version).count() for version in range(3)
    ] == [5, 9, 11]
    history = set(
        bag(
            finance.ledger_history(undisturbed),
            "version",
            "batch_id",
            "total_lines",
            "claim_cost",
        )
    )
    assert history == {(0, None, 5, 180), (1, FIRST, 9, 245), (2, SECOND, 11, 245)}
    with pytest.raises(ValueError, match="versions 0 to 2"):
        finance.ledger_as_of(undisturbed, 3)


def test_compacted_tables_use_partition_pruning(
    loaded, late_rows, undisturbed_content, small_buckets, monkeypatch
):
    compact_tables(loaded)
    read_buckets_spy = Mock(wraps=read_buckets)
    monkeypatch.setattr("closebook.sources.table.read_buckets", read_buckets_spy)
    run_late_batches(loaded, late_rows, BATCHES, Run.start())

    large_tables = (
        loaded.gl_detail,
        loaded.fact_claim,
        loaded.clean(POLICY),
        loaded.dim_party,
    )
    base_paths = [table.data_path(table.snapshot().base) for table in large_tables]
    assert sorted(call.args[0] for call in read_buckets_spy.call_args_list) == sorted(
        base_paths
    )
    assert content(loaded) == undisturbed_content


def test_single_batches_with_compaction_between_match_backlog_run(
    loaded, late_rows, undisturbed_content
):
    run_late_batch(loaded, late_rows, JANUARY)
    compact_tables(loaded)
    run_late_batch(
        loaded,
        late_rows.filter(f"booking_date = '{FEBRUARY}'").drop("booking_date"),
        FEBRUARY,
        "2026-01",
    )
    assert content(loaded) == undisturbed_content


def test_close_lag_posts_recent_adjustments_to_origin_period(
    loaded, late_rows, small_extracts
):
    run_late_batches(
        loaded, late_rows, list_batches(late_rows, close_lag=4), Run.start()
    )
    log = drop_run_metadata(loaded.late_arrival_log.read())
    assert_same_rows(
        log.toArrow(),
        run_duckdb(small_extracts, expected.statement("late_delayed_close")),
    )
    assert set(
        bag(log.filter("origin_period = '2025-11'"), "entry_type", "posting_period")
    ) == {("LATE_ADJ", "2025-11")}


def test_reruns_replay_landed_files_and_are_idempotent(
    spark, booked, undisturbed_content
):
    modified_claims = create_dataframe(
        spark, LATE_CLAIM.schema, [claim("CLM1", 1.0, booking_date=JANUARY)]
    )
    run_late_batch(booked, modified_claims, JANUARY)
    late_claims.append_raw(booked, modified_claims, [FIRST], Run.start())
    assert content(booked) == undisturbed_content


def test_recovers_from_repeated_commit_failures(
    loaded, late_rows, undisturbed_content, monkeypatch
):
    fail_on = [
        "control.audit_log",
        "claims.fraud_triage",
        "finance.late_arrival_log",
        "finance.trial_balance_by_origin",
    ]
    original_commit = Table.commit

    def flaky_commit(table, snapshot):
        if table.name in fail_on:
            fail_on.remove(table.name)
            raise ConnectionError(table.name)
        original_commit(table, snapshot)

    monkeypatch.setattr(Table, "commit", flaky_commit)
    monkeypatch.setattr(late_claims, "BATCHES_PER_PASS", 1)
    while fail_on:
        with pytest.raises(ConnectionError):
            run_late_batches(loaded, late_rows, BATCHES, Run.start())

    with pytest.raises(BatchRejectedError, match=f"submit {FIRST} again first"):
        run_late_batch(loaded, late_rows, FEBRUARY)
    with pytest.raises(BatchRejectedError, match=f"submit {FIRST} again first"):
        compact_tables(loaded)
    run_late_batches(loaded, late_rows, BATCHES, Run.start())
    assert content(loaded) == undisturbed_content


def test_failed_backlog_run_does_not_close_period_with_pending_journals(
    loaded, late_rows, monkeypatch
):
    monkeypatch.setattr(finance, "draft_journals", Mock(side_effect=ConnectionError))
    with pytest.raises(ConnectionError):
        run_late_batches(loaded, late_rows, BATCHES, Run.start())
    statuses = dict(
        loaded.period_register.read().select("posting_period", "status").collect()
    )
    assert statuses == {"2025-11": "CLOSED", "2025-12": "CLOSED", "2026-01": "OPEN"}


def test_rejects_abandoned_batch_after_its_period_closes(loaded, late_rows):
    close_periods(loaded, BATCHES)
    with pytest.raises(
        BatchRejectedError, match=f"{FIRST} cannot be booked after {SECOND}"
    ):
        run_late_batch(loaded, late_rows, JANUARY)


def test_rebooking_landed_batches_restores_journals_after_ledger_rebuild(
    booked, undisturbed_content
):
    finance.publish_ledger(booked, finance.ledger_as_of(booked, 0), Run.start())
    assert booked.gl_detail.read().count() == 5
    rebook_landed_batches(booked, Run.start())
    assert content(booked) == undisturbed_content


def test_upgrades_legacy_ledger_before_booking(loaded, late_rows, undisturbed_content):
    loaded.gl_detail.replace(loaded.gl_detail.read().drop(*AUDIT_DEFAULTS))
    shutil.rmtree(loaded.trial_balance_by_origin.path)
    run_late_batches(loaded, late_rows, BATCHES, Run.start())
    assert content(loaded) == undisturbed_content


def test_rebuilds_missing_restated_trial_balance_with_all_journals(
    booked, undisturbed_content
):
    shutil.rmtree(booked.trial_balance_by_origin.path)
    finance.upgrade_ledger(booked, Run.start())
    assert content(booked) == undisturbed_content


def test_posts_nothing_if_closed_period_balance_would_change(
    loaded, late_rows, monkeypatch
):
    original_adjustment_journals = journals.adjustment_journals

    def build_backdated_journals(*args):
        return update_where(
            original_adjustment_journals(*args), "true", {BOOKED: RESTATED}
        )

    monkeypatch.setattr(journals, "adjustment_journals", build_backdated_journals)
    with pytest.raises(ClosedPeriodViolationError, match="changes 3 balance"):
        run_late_batch(loaded, late_rows, JANUARY)
    for table in (
        loaded.gl_detail,
        loaded.late_arrival_log,
        loaded.trial_balance,
        loaded.trial_balance_by_origin,
    ):
        assert not table.snapshot().parts
    assert values(loaded.closed_period_log.read(), "changed_balances") == [3]


def test_error_lists_missing_base_tables(warehouse, late_rows):
    with pytest.raises(MissingTablesError, match="raw.claim.*finance.gl_detail"):
        run_late_batch(warehouse, late_rows, JANUARY)


@pytest.mark.parametrize("day", [LATE_JANUARY, date(2026, 2, 1)])
def test_rejects_out_of_order_batch_before_landing(spark, booked, day):
    with pytest.raises(BatchRejectedError, match="cannot be booked"):
        run_late_batch(
            booked, create_dataframe(spark, CLAIM.schema, [claim("CLM1")]), day
        )
    assert booked.landing.landed_batches(LATE_CLAIM.name) == [FIRST, SECOND]


def test_empty_batch_fails_balance_check(booked, late_rows):
    with pytest.raises(GateFailed, match="no rows ingested"):
        run_late_batch(booked, late_rows, APRIL)
    assert list(booked.gl_detail.snapshot().parts) == [FIRST, SECOND]
