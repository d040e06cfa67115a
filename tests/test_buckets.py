"""Tests that the cost of looking up a few IDs in a partitioned table is independent of table size."""

from __future__ import annotations

import re

import pytest

from closebook.operators.joins import restrict
from closebook.sources.buckets import BUCKET
from closebook.sources.table import Snapshot
from closebook.streaming import feed
from tests.support import bag, create_dataframe, get_physical_plan

pytestmark = pytest.mark.usefixtures("small_buckets")


def records(spark, start_id, count):
    return spark.range(start_id, start_id + count, 1, 1).selectExpr(
        "string(id) AS id", "md5(string(id)) AS value"
    )


def create_populated_table(warehouse, row_count, key="id"):
    table = warehouse.table(f"test.of_{row_count}", key=key, found_by="id")
    table.replace(records(warehouse.spark, 0, row_count))
    return table


def ids(spark, *id_values):
    return create_dataframe(spark, "id string", [(value,) for value in id_values])


def test_partition_pruning_bounds_rows_scanned_as_table_grows(spark, warehouse):
    def count_scanned_rows(row_count):
        table = create_populated_table(warehouse, row_count)
        table.compact()
        pruned_df = table.read(around=ids(spark, "7"))
        assert re.search(
            rf"PartitionFilters: \[[^\]]*{BUCKET}", get_physical_plan(pruned_df)
        )
        assert ("7",) in bag(pruned_df, "id") and len(
            bag(pruned_df, "input_file_name()")
        ) == 1
        return pruned_df.count()

    assert count_scanned_rows(3000) < 1.5 * count_scanned_rows(300) < 150


def test_partitioning_preserves_rows_and_parts_and_is_idempotent(spark, warehouse):
    table = create_populated_table(warehouse, 300)
    changes = [
        ("1", "new", False),
        ("2", None, True),
        ("x", "added", False),
        (None, "no id", False),
    ]
    table.put(
        create_dataframe(spark, "id string, value string, _removed boolean", changes),
        ["1"],
    )
    keys_df = ids(spark, "1", "2", "3", "3", "x", "unknown", None)
    all_rows = bag(table.read())
    matches = bag(restrict(table.read(), keys_df, "id"))

    for rewrite, expected_parts in ((table.partition_base, ["1"]), (table.compact, [])):
        rewrite()
        snapshot = table.snapshot()
        assert snapshot.buckets > 1 and list(snapshot.parts) == expected_parts
        assert (
            bag(table.read()) == all_rows
            and bag(restrict(table.read(around=keys_df), keys_df, "id")) == matches
        )
        rewrite()
        assert table.snapshot().number == snapshot.number
    assert table.read(around=ids(spark)).isEmpty()


def test_incremental_read_stays_bounded_as_history_grows(spark, warehouse, monkeypatch):
    monkeypatch.setattr(feed, "MAX_PARTS", 20)
    table = create_populated_table(warehouse, 20, key=None)
    scan_stats = []
    for number in range(1, 110):
        increment = f"{number:010d}"
        if number % 21 == 3 and number > 21:
            pruned_df = feed.read_before_increment(table, increment, ids(spark, "7"))
            scan_stats.append(
                (pruned_df.count(), len(bag(pruned_df, "input_file_name()")))
            )
        feed.compact_if_due(table, increment)
        table.put(records(spark, 20 * number, 20), [increment])

    num_rows, num_files = zip(*scan_stats, strict=True)
    assert (
        table.read().count() == 2200
        and max(num_rows) < 1.5 * num_rows[0]
        and max(num_files) == num_files[0]
    )


def test_snapshot_uses_latest_manifest(warehouse):
    table = warehouse.table("test.busy")
    assert not table.exists()
    for version in range(1, 35):
        table.commit(Snapshot(table, version))
        assert table.snapshot().number == version
