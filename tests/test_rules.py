"""Tests for data quality rules, row validation and result summaries."""

from __future__ import annotations

from collections import Counter

import pytest

from closebook.operators.rules import (
    apply_rules,
    get_invalid_rows,
    in_range,
    in_set,
    matches,
    not_null,
    get_valid_rows,
    references,
    summarize_rule_results,
    count_rule_outcomes,
)
from closebook.sources.scratch import materialize
from tests.support import bag, create_dataframe

RULES = (not_null("id"), in_set("colour", ["red"], "R1"), in_range("size", 0, 9, "R10"))
ROWS = [(1, "red", 1), (2, "blue", 1), (3, "red", 10), (None, None, None)]


@pytest.mark.parametrize(
    ("rule", "kind", "sound", "broken"),
    [
        (not_null("value"), "string", ["", "x"], [None]),
        (in_range("value", 0, 1), "double", [0.0, 1.0], [None, -0.001, 1.001]),
        (in_range("value", None, 5), "int", [-9, 5], [None, 6]),
        (in_set("value", ["A", "it's"]), "string", ["A", "it's"], [None, "a", " A"]),
        (
            matches("value", r"a|\d{2}$"),
            "string",
            ["a", "12"],
            [None, "ab", "123", "12\n"],
        ),
        (
            references("value", "parent", parent_key="id"),
            "string",
            [None, "P1"],
            ["p1", "P1 ", ""],
        ),
    ],
    ids=lambda value: getattr(value, "rule_type", ""),
)
def test_each_rule_type_handles_edge_cases(spark, rule, kind, sound, broken):
    df = create_dataframe(
        spark, f"value {kind}", [(value,) for value in sound + broken]
    )
    evaluated = apply_rules(
        df, [rule], {"parent": create_dataframe(spark, "id string", [("P1",), (None,)])}
    )
    expected = [
        *((value, "") for value in sound),
        *((value, rule.rule_id) for value in broken),
    ]
    assert bag(evaluated, "value", "failed_rules") == Counter(expected)


@pytest.fixture
def judged(spark):
    return apply_rules(
        create_dataframe(spark, "id int, colour string, size int", ROWS), RULES, {}
    )


def test_only_hard_rules_quarantine_rows(judged):
    assert bag(get_valid_rows(judged)) == Counter(ROWS[:2])
    assert bag(get_invalid_rows(judged), "id", "failed_rules") == Counter(
        [(3, "R10"), (None, "NN_id,R1,R10")]
    )


def test_summary_counts_per_rule_and_includes_empty_entities(judged):
    outcome_counts = count_rule_outcomes(
        judged.selectExpr("*", "'full' AS entity"), ["entity"]
    )
    results = summarize_rule_results(
        outcome_counts, {"full": RULES, "empty": RULES[:1]}
    )
    assert bag(
        results,
        "entity",
        "rule_id",
        "rows_evaluated",
        "rows_failed",
        "fail_rate",
        "passed",
    ) == Counter(
        [
            ("full", "NN_id", 4, 1, 0.25, False),
            ("full", "R1", 4, 2, 0.5, False),
            ("full", "R10", 4, 2, 0.5, False),
            ("empty", "NN_id", 0, 0, 0.0, True),
        ]
    )


def test_duplicates_with_null_id_do_not_cause_partition_skew(shuffling):
    shuffling.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    shuffling.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    shuffling.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = shuffling.range(0, 40_000, numPartitions=40).selectExpr(
        "CAST(NULL AS string) AS id", "'P1' AS parent_id"
    )
    parents = {"parent": create_dataframe(shuffling, "parent_id string", [("P1",)])}
    evaluated = apply_rules(
        materialize(df), [references("parent_id", "parent")], parents
    )
    rows_per_partition = bag(get_valid_rows(evaluated), "spark_partition_id()")
    assert (
        rows_per_partition.total() == 40_000
        and max(rows_per_partition.values()) < 15_000
    )


def test_rule_id_cannot_contain_commas():
    with pytest.raises(ValueError, match="commas"):
        not_null("id", "a,b")
