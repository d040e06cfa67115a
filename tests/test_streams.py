"""Streaming results match the batch results regardless of input splits, ordering or restarts."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from closebook.errors import IngestionModeConflictError
from closebook.jobs.base_load import run_base_load
from closebook.jobs.finance import publish_ledger
from closebook.jobs.late_claims import run_late_batch
from closebook.jobs.quality import read_parent_tables
from closebook.operators.rules import get_invalid_rows
from closebook.plans import journals, ledger
from closebook.plans.book import Book
from closebook.plans.entities import BILLING, CLAIM, LATE_CLAIM, POLICY
from closebook.plans.journals import arrival_log, calculate_net_adjustments
from closebook.queries import expected
from closebook.run import Run, drop_run_metadata
from closebook.sources.scratch import materialize
from closebook.sources.table import Table
from closebook.streaming import feed as feeds
from closebook.streaming.billing import start_collected_premium
from closebook.streaming.feed import Feed
from closebook.streaming.ingest import aggregate_daily_totals, start_raw_ingest
from closebook.streaming.journals import start_late_journals
from closebook.streaming.quality import start_conform, start_monitor
from tests.extracts import (
    APRIL,
    FEBRUARY,
    JANUARY,
    make_arrow_table,
    claim,
    make_edge_case_book,
)
from tests.support import assert_same_rows, bag, create_dataframe, run_duckdb, values

NUM_INCREMENTS = 4


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed").mkdir()
    return Feed(str(tmp_path / "feed"), files_per_increment=1)


def write_feed_file(feed, entity, rows):
    """Write one Parquet file, setting its modification time so the stream reads files in write order."""
    file_index = len(list(Path(feed.path).iterdir()))
    path = Path(feed.path, f"{file_index}.parquet")
    pq.write_table(make_arrow_table(entity.extract.schema, rows), path)
    os.utime(path, (file_index + 1, file_index + 1))


@pytest.fixture
def run_roughly(feed, monkeypatch, small_buckets):
    """Return a runner that streams shuffled edge-case rows, fails partway through increment two, and restarts."""
    monkeypatch.setattr(feeds, "MAX_PARTS", 2)

    def run_with_restart(entity, start_query, fail_on_table):
        rows = make_edge_case_book()[entity.extract]
        random.Random(5).shuffle(rows)
        write_feed_file(feed, entity, rows[::NUM_INCREMENTS])
        start_query().awaitTermination()
        for offset in range(1, NUM_INCREMENTS):
            write_feed_file(feed, entity, rows[offset::NUM_INCREMENTS])

        original_commit = Table.commit

        def commit_then_fail(table, snapshot):
            original_commit(table, snapshot)
            if table.name == fail_on_table.name:
                raise ConnectionError("stopped from outside")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped from outside"
        ):
            patch.setattr(Table, "commit", commit_then_fail)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run_with_restart


@pytest.fixture(scope="module")
def book(spark, odd_extracts):
    return Book(spark, odd_extracts)


@pytest.fixture(scope="module")
def parents(book):
    return {POLICY.name: materialize(book.clean(POLICY))}


def assert_matches_expected(df, book, query_name):
    expected_table = run_duckdb(book.folder, expected.statement(query_name))
    assert_same_rows(df.select(*expected_table.column_names).toArrow(), expected_table)


def test_raw_ingest_stores_each_row_once_and_audits_each_increment(
    warehouse, feed, run_roughly, book
):
    raw = warehouse.raw(BILLING.extract)
    run_roughly(
        BILLING,
        lambda: start_raw_ingest(warehouse, BILLING.extract, feed, Run.start()),
        fail_on_table=raw,
    )
    assert_matches_expected(
        aggregate_daily_totals(BILLING.extract, raw.read()), book, "stream_raw_ingest"
    )
    assert len(bag(raw.read(), "batch_id", "source_file")) == NUM_INCREMENTS
    assert bag(warehouse.audit_log.read(), "status") == {("SUCCESS",): NUM_INCREMENTS}


def test_conform_maintains_clean_and_quarantine_tables(
    warehouse, feed, run_roughly, book, parents
):
    clean = warehouse.clean(CLAIM.extract)
    run_roughly(
        CLAIM,
        lambda: start_conform(warehouse, CLAIM, feed, parents, Run.start()),
        fail_on_table=clean,
    )
    assert_matches_expected(clean.read(), book, "conform_claim")
    invalid_df = get_invalid_rows(book.judged(CLAIM))
    assert bag(warehouse.quarantine(CLAIM.extract).read(), *invalid_df.columns) == bag(
        invalid_df
    )


def test_monitor_counts_each_row_once_in_its_month(
    warehouse, feed, run_roughly, book, parents
):
    monitor = warehouse.rule_monitor(CLAIM.extract)
    run_roughly(
        CLAIM,
        lambda: start_monitor(warehouse, CLAIM, feed, parents, Run.start()),
        fail_on_table=monitor,
    )
    assert_matches_expected(monitor.read(), book, "stream_quality_monitor")


def test_collected_premium_uses_latest_version_of_each_transaction(
    warehouse, feed, run_roughly, book
):
    totals = warehouse.collected_premium
    run_roughly(
        BILLING,
        lambda: start_collected_premium(warehouse, feed, Run.start()),
        fail_on_table=totals,
    )
    assert_matches_expected(totals.read(), book, "collected_premium")


def test_net_journal_adjustments_match_latest_valid_batch(
    warehouse, feed, run_roughly, book, parents
):
    publish_ledger(warehouse, book.base_claim_lines, Run.start())
    run_roughly(
        LATE_CLAIM,
        lambda: start_late_journals(warehouse, feed, parents, Run.start()),
        warehouse.gl_detail,
    )
    gl_df = warehouse.gl_detail.read()
    assert_matches_expected(
        calculate_net_adjustments(gl_df), book, "stream_late_journals"
    )
    assert_matches_expected(
        warehouse.quarantine(CLAIM.extract).read(), book, "late_quarantine"
    )
    assert bag(drop_run_metadata(warehouse.late_arrival_log.read())) == bag(
        arrival_log(gl_df.filter("late_arrival"))
    )
    expected_balance_df = ledger.trial_balance(gl_df, ledger.BOOKED)
    assert bag(warehouse.trial_balance.read(), *expected_balance_df.columns) == bag(
        expected_balance_df
    )
    assert (
        values(warehouse.closed_period_log.read(), "changed_balances")
        == [0] * NUM_INCREMENTS
    )


def test_late_claim_posts_to_open_period_and_is_reversed_when_superseded_by_invalid_version(
    loaded, feed
):
    unchanged_claim = claim("CLM2", 30.0, 0.0, booking_date=FEBRUARY)
    write_feed_file(
        feed, LATE_CLAIM, [unchanged_claim, claim("CLM1", 140.0, booking_date=JANUARY)]
    )
    write_feed_file(
        feed,
        LATE_CLAIM,
        [claim("CLM1", incurred_amount=-1.0, extract_ts="2027", booking_date=JANUARY)],
    )
    start_late_journals(
        loaded, feed, read_parent_tables(loaded, LATE_CLAIM), Run.start()
    ).awaitTermination()
    posted = bag(
        loaded.late_arrival_log.read(), "claim_id", "posting_period", "adjustment"
    )
    assert posted == {("CLM1", "2026-02", 40): 1, ("CLM1", "2026-02", -40): 1}

    with pytest.raises(IngestionModeConflictError, match="base load"):
        run_base_load(loaded)
    with pytest.raises(IngestionModeConflictError, match="late batch"):
        run_late_batch(
            loaded,
            create_dataframe(loaded.spark, LATE_CLAIM.extract.schema, [claim("CLM1")]),
            APRIL,
        )
    adjustments_df = loaded.gl_detail.read().filter("late_arrival")
    assert bag(drop_run_metadata(loaded.late_arrival_log.read())) == bag(
        arrival_log(adjustments_df)
    )


def test_directories_read_per_posting_stay_bounded_as_journals_accumulate(
    loaded, feed, monkeypatch
):
    input_dir_counts = []
    original_claim_lines = journals.claim_lines

    def spy_claim_lines(lines, claims):
        input_dir_counts.append(
            len({path.rsplit("/", 1)[0] for path in lines.inputFiles()})
        )
        return original_claim_lines(lines, claims)

    monkeypatch.setattr(feeds, "MAX_PARTS", 1)
    monkeypatch.setattr(journals, "claim_lines", spy_claim_lines)
    for paid in (101.0, 103.0, 106.0, 110.0, 115.0):
        write_feed_file(
            feed,
            LATE_CLAIM,
            [claim("CLM1", paid, extract_ts=f"2027-{paid}", booking_date=JANUARY)],
        )
    start_late_journals(
        loaded, feed, read_parent_tables(loaded, LATE_CLAIM), Run.start()
    ).awaitTermination()
    assert len(input_dir_counts) == 5 and max(input_dir_counts) <= 3
    assert sorted(values(loaded.gl_detail.read().filter("late_arrival"), "amount")) == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert len(loaded.gl_detail.snapshot().parts) == 5


def test_missing_journal_index_is_rebuilt_from_ledger(loaded, feed):
    for paid in (140.0, 150.0):
        loaded.journal_index = loaded.table(
            f"finance.index_{paid:.0f}", found_by="source_ref"
        )
        write_feed_file(
            feed,
            LATE_CLAIM,
            [claim("CLM1", paid, extract_ts=f"2027-{paid}", booking_date=JANUARY)],
        )
        start_late_journals(
            loaded, feed, read_parent_tables(loaded, LATE_CLAIM), Run.start()
        ).awaitTermination()
    assert sorted(values(loaded.late_arrival_log.read(), "adjustment")) == [10, 40]


def test_stream_raises_when_ledger_has_batch_journals(spark, loaded, feed):
    run_late_batch(
        loaded,
        create_dataframe(spark, LATE_CLAIM.extract.schema, [claim("CLM1", 140.0)]),
        JANUARY,
    )
    with pytest.raises(IngestionModeConflictError, match="batch job"):
        start_late_journals(
            loaded, feed, read_parent_tables(loaded, LATE_CLAIM), Run.start()
        )
