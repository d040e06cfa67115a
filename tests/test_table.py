"""Table writes are atomic and idempotent."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

from closebook.errors import ConcurrentWriteError, MissingTablesError
from closebook.operators.merge import DELETE_FLAG
from closebook.sources.table import replace_routed
from tests.support import bag, create_dataframe


@pytest.fixture
def rows(spark):
    return lambda *records: create_dataframe(spark, "id string, value int", records)


@pytest.fixture
def keyed(warehouse, rows):
    """Return a keyed table whose second part deletes key ``b``."""
    table = warehouse.table("zone.keyed", key="id")
    table.replace(rows(("a", 0), ("b", 0), ("c", 0)))
    table.put(rows(("a", 1), ("d", 1)), ["1"])
    table.put(
        rows(("a", 2), ("b", 2)).selectExpr("*", f"id = 'b' AS {DELETE_FLAG}"), ["2"]
    )
    return table


def test_reading_unpublished_table_raises(warehouse):
    with pytest.raises(MissingTablesError, match="zone.absent"):
        warehouse.table("zone.absent").read()


def test_replacing_table_from_itself_preserves_reader_snapshot(warehouse, rows):
    table = warehouse.table("zone.plain")
    original_df = table.replace(rows(("a", 1)))
    table.replace(original_df.selectExpr("id", "value + 1 AS value"))
    table.create("other string")
    assert (bag(original_df), bag(table.read())) == ({("a", 1): 1}, {("a", 2): 1})


def test_failed_write_leaves_table_unchanged(warehouse, rows, spark):
    table = warehouse.table("zone.plain")
    table.replace(rows(("a", 1)))
    with pytest.raises(SparkRuntimeException, match="broken off"):
        table.replace(
            spark.range(100).selectExpr(
                "IF(id = 99, raise_error('broken off'), 'b') AS id", "1 AS value"
            )
        )
    assert bag(table.read()) == {("a", 1): 1}


def test_put_overwrites_existing_part_and_new_columns_are_null_in_older_rows(
    warehouse, rows
):
    table = warehouse.table("zone.log")
    table.put(rows(("a", 1), ("a", 1)), ["first"])
    table.put(rows(("stale", 2)), ["second"])
    table.put(
        rows(("a", 2)).selectExpr("string(value) AS value", "id", "true AS added"),
        ["second"],
    )
    assert bag(table.read()) == {("a", 1, None): 2, ("a", 2, True): 1}


def test_put_writes_multiple_batches_and_marks_empty_batch_as_stored(warehouse, rows):
    table = warehouse.table("zone.log")
    table.put(
        rows(("x", 1), ("z", 3)).selectExpr("value", "id AS batch_id"), ["x", "y", "z"]
    )
    assert table.snapshot().lacking("wxyz") == ["w"]
    assert bag(table.snapshot().read_parts(["y", "z"])) == {(3, "z"): 1}


def test_keyed_table_returns_latest_row_per_key(keyed):
    assert bag(keyed.read()) == Counter([("a", 2), ("c", 0), ("d", 1)])
    assert bag(keyed.snapshot().before("2").read()) == Counter(
        [("a", 1), ("b", 0), ("c", 0), ("d", 1)]
    )


def test_history_returns_validity_interval_for_each_row_version(keyed):
    history = bag(
        keyed.snapshot().read_history(), "id", "value", "valid_from", "valid_until"
    )
    assert set(history) == {
        ("a", 0, "", "1"),
        ("a", 1, "1", "2"),
        ("a", 2, "2", None),
        ("b", 0, "", "2"),
        ("c", 0, "", None),
        ("d", 1, "1", None),
    }


def test_compaction_preserves_rows_and_tracks_compacted_parts(keyed, rows):
    expected_rows = bag(keyed.read())
    keyed.compact(before="2")
    assert bag(keyed.read()) == expected_rows
    assert list(keyed.snapshot().parts) == ["2"] and keyed.snapshot().lacking(
        "123"
    ) == ["3"]
    assert len(keyed.unused_folders()) == 2
    with pytest.raises(ValueError, match="compacted"):
        keyed.put(rows(("a", 9)), ["1"])


def test_draft_is_not_visible_and_cannot_overwrite_concurrent_write(warehouse, rows):
    table = warehouse.table("zone.plain")
    draft = table.draft(rows(("mine", 1)))
    assert not table.exists()
    table.replace(rows(("theirs", 1)))
    with pytest.raises(ConcurrentWriteError):
        draft.publish()
    assert bag(table.read()) == {("theirs", 1): 1}


def test_replace_routed_truncates_table_with_no_matching_rows(warehouse, rows):
    tables = {"a": warehouse.table("zone.first"), "b": warehouse.table("zone.second")}
    assert [*map(bag, replace_routed(rows(("a", 1), ("b", 2)), "id", tables))] == [
        {("a", 1): 1},
        {("b", 2): 1},
    ]
    replace_routed(rows(("a", 3)), "id", tables)
    assert tables["b"].read().isEmpty()


def test_exposed_view_reflects_subsequent_writes(warehouse, rows, spark):
    table = warehouse.table("zone.plain")
    table.replace(rows(("a", 1)))
    view_name = table.expose()
    table.put(rows(("b", 2)), ["more"])
    assert spark.table(view_name).count() == 2
