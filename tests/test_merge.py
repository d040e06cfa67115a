"""Tests for the deduplication, merge and schema alignment operators."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

from closebook.operators.layout import align_to_schema, create_literal_df, with_defaults
from closebook.operators.merge import DELETE_FLAG, insert_missing, update_where, upsert
from closebook.operators.versions import first_per_key
from tests.support import bag, create_dataframe, get_physical_plan


def test_first_per_key_handles_duplicates_ties_and_scopes(spark):
    versions = [("a", 1, 1), ("a", 1, 2), ("a", 1, 2), ("a", 2, 0), (None, 1, 9)]
    df = create_dataframe(spark, "id string, scope int, ts int", versions)
    assert bag(first_per_key(df, "id", "ts DESC")) == {("a", 1, 2): 1}
    assert bag(first_per_key(df, "id", "ts DESC", keep_ties=True)) == {("a", 1, 2): 2}
    assert bag(first_per_key(df, "id", "ts DESC", within=["scope"])) == {
        ("a", 1, 2): 1,
        ("a", 2, 0): 1,
    }


def test_first_per_key_applies_partial_group_limit_before_shuffle(spark):
    plan = get_physical_plan(
        first_per_key(
            spark.range(100).selectExpr("id % 3 AS key", "id"), "key", "id DESC"
        )
    )
    pre_shuffle_plan = plan.split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan and "Partial" in pre_shuffle_plan


def test_upsert_updates_inserts_and_deletes(any_session):
    target = create_dataframe(
        any_session,
        "id string, value int",
        [("kept", 1), ("changed", 2), ("gone", 3), (None, 4)],
    )
    changes = create_dataframe(
        any_session,
        f"id string, value int, batch int, {DELETE_FLAG} boolean",
        [
            ("changed", 20, 1, None),
            ("changed", None, 2, False),
            ("gone", 3, 1, True),
            ("back", 0, 1, True),
            ("back", 5, 2, None),
            (None, 4, 1, None),
        ],
    )
    result = bag(upsert(target, changes, "id", "batch"))
    assert result == Counter(
        [("kept", 1), ("changed", None), ("back", 5), (None, 4), (None, 4)]
    )


def test_insert_missing_skips_existing_keys(spark):
    target = create_dataframe(spark, "id int, value string", [(1, "old")])
    source = create_dataframe(spark, "id int", [(1,), (2,)])
    assert bag(insert_missing(target, source, "id")) == {(1, "old"): 1, (2, None): 1}


def test_update_where_uses_original_values_and_skips_null_conditions(spark):
    df = create_dataframe(spark, "a int, b int", [(1, 2), (5, 3), (None, 4)])
    assert bag(update_where(df, "a < b", {"a": "b", "b": "a"})) == Counter(
        [(2, 1), (5, 3), (None, 4)]
    )


def test_align_to_schema_matches_by_name_and_is_idempotent(spark):
    schema = "day date, amount decimal(18,2), count int, missing boolean"
    rows = [(0, "3", 1.005, "2026-01-02"), (0, "x", 1e17, "2026-1-2")]
    df = create_dataframe(
        spark, "surplus int, count string, amount double, day string", rows
    )
    aligned = align_to_schema(df, schema)
    assert bag(aligned) == Counter(
        [(date(2026, 1, 2), Decimal("1.01"), 3, None), (None, None, None, None)]
    )
    assert aligned.dtypes == create_dataframe(spark, schema, []).dtypes
    assert bag(align_to_schema(aligned, schema)) == bag(aligned)


def test_with_defaults_fills_only_nulls_and_missing_columns(spark):
    df = create_dataframe(spark, "a string, b string", [("x", None), ("y", "own")])
    filled = with_defaults(df, {"b": "a", "c": "false"})
    assert bag(filled) == Counter([("x", "x", False), ("y", "own", False)])


def test_create_literal_df_preserves_schema_for_missing_values_and_empty_input(spark):
    schema = "name string, day date"
    assert bag(
        create_literal_df(spark, [{"name": "a", "other": 1}, {}], schema)
    ) == Counter([("a", None), (None, None)])
    empty_df = create_literal_df(spark, [], schema)
    assert empty_df.isEmpty() and empty_df.dtypes == [
        ("name", "string"),
        ("day", "date"),
    ]
