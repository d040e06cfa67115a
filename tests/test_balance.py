"""Tests for load reconciliation, balance statuses, and raising on failed loads."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from closebook.errors import GateFailed
from closebook.operators.balance import (
    find_control_violations,
    raise_on_failed_loads,
    add_balance_status,
    reconcile,
)
from tests.support import bag, create_dataframe

GROUP_COLUMNS = ["load", "control_column"]
CONTROL_SCHEMA = "load string, control_column string, control_amount decimal(18,2), source_system string, source_file string"

# Maps each load name to (source row amounts, target row amounts).
LOAD_CASES = {
    "whole": (["1.10", None], [None, "1.10"]),
    "short": (["1", "0"], ["1"]),
    "drifted": (["100"], ["112.50"]),
    "lost": (["5"], []),
    "unpriced": ([None], [None]),
    "invented": ([], ["1"]),
    "never sent": ([], []),
}


@pytest.fixture(scope="module")
def reconciled(spark):
    def build_control_df(side_index):
        rows = [
            (load, "amount", amount and Decimal(amount), f"system {i}", "one file")
            for load, amounts_by_side in LOAD_CASES.items()
            for i, amount in enumerate(amounts_by_side[side_index])
        ]
        return create_dataframe(spark, CONTROL_SCHEMA, rows)

    expected_loads_df = create_dataframe(
        spark,
        "load string, control_column string",
        [(load, "amount") for load in LOAD_CASES],
    )
    return reconcile(
        build_control_df(0), build_control_df(1), GROUP_COLUMNS, expected_loads_df
    )


def test_assigns_status_and_message_to_each_load(reconciled):
    assert set(bag(add_balance_status(reconciled), "load", "status", "message")) == {
        ("whole", "SUCCESS", "balanced"),
        ("unpriced", "SUCCESS", "balanced"),
        ("drifted", "WARN", "control-total variance -12.50 on amount"),
        ("short", "FAILED", "row-count imbalance (+1)"),
        ("invented", "FAILED", "row-count imbalance (-1)"),
        ("never sent", "FAILED", "no rows ingested"),
        (
            "lost",
            "FAILED",
            "no rows ingested; row-count imbalance (+1); control-total variance +5.00 on amount",
        ),
    }


def test_deduplicates_source_systems_and_files(reconciled):
    assert bag(reconciled.filter("load = 'whole'"), "source_systems", "file_count") == {
        ("system 0,system 1", 1): 1
    }


@pytest.mark.parametrize(
    ("tolerance", "status"), [("0.124", "WARN"), ("0.125", "SUCCESS")]
)
def test_tolerance_is_relative_to_source_total(reconciled, tolerance, status):
    assert (
        add_balance_status(reconciled, Decimal(tolerance))
        .filter("load = 'drifted'")
        .first()
        .status
        == status
    )


def test_reports_each_control_violation_independently(reconciled):
    violations_df = find_control_violations(
        add_balance_status(reconciled), ["load"]
    ).filter("load IN ('lost', 'whole')")
    assert bag(
        violations_df, "control_name", "severity", "expected", "actual"
    ) == Counter(
        [
            ("EMPTY_INGESTION", "HIGH", "> 0 rows", "0"),
            ("ROW_COUNT_BALANCE", "HIGH", "1", "0"),
            ("CONTROL_TOTAL_BALANCE", "MEDIUM", "5.00", None),
        ]
    )


def test_raises_with_all_failed_loads_and_ignores_warnings(reconciled):
    raise_on_failed_loads(
        add_balance_status(reconciled).filter("status <> 'FAILED'"), ["load"]
    )
    with pytest.raises(GateFailed) as exc_info:
        raise_on_failed_loads(add_balance_status(reconciled), ["load"])
    assert set(exc_info.value.failures) == {"short", "lost", "invented", "never sent"}
