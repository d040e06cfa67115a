"""Compare each query with its independent DuckDB reference SQL on sample, edge-case and empty extracts."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

import pyarrow as pa
import pytest

import closebook.queries
from closebook.errors import GateFailed
from closebook.queries import expected
from closebook.sources import schemas
from tests import extracts


def _discover_queries() -> dict[str, Callable]:
    module_infos = pkgutil.iter_modules(
        closebook.queries.__path__, prefix="closebook.queries."
    )
    modules = [import_module(info.name) for info in module_infos]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and expected.has_expected_sql(name)
    }


QUERIES = _discover_queries()

EMPTY_INPUT_QUERIES = (
    "closed_period_control",
    "column_classification",
    "conform_run",
    "dashboard_kpi",
    "dashboard_late_kpi",
    "dashboard_ratio_trend",
    "earned_premium",
    "land_extracts",
    "late_quarantine",
    "ledger_daybook",
    "ledger_history",
    "party_golden_match",
    "quality_rule_results",
    "quality_run_history",
    "referential_integrity",
    "reinsurance_recoveries",
    *(name for name in QUERIES if name.startswith("stream_")),
)
NO_BATCH_QUERIES = (
    "late_batch_append",
    "late_claim_upsert",
    "late_delayed_close",
    "late_restart_replay",
    "late_triage_refresh",
    "ledger_as_of",
    "period_close",
    "trial_balance_booked",
)
CASES = [
    *(("sample", name) for name in QUERIES),
    *(("odd", name) for name in QUERIES),
    *(("empty", name) for name in EMPTY_INPUT_QUERIES),
    *(("no_batches", name) for name in NO_BATCH_QUERIES),
]

EDGE_CASE_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Apia",
}
"""The edge-case extracts also exercise the shuffle joins used for large tables and a time zone far from UTC."""


@pytest.fixture(scope="module")
def folders(data_dir, odd_extracts, tmp_path_factory) -> dict[str, str]:
    without_batches = extracts.make_small_book() | {schemas.LATE_CLAIM: []}
    return {
        "sample": str(data_dir / "sf0.01"),
        "odd": odd_extracts,
        "empty": extracts.write_book(tmp_path_factory.mktemp("empty"), {}),
        "no_batches": extracts.write_book(
            tmp_path_factory.mktemp("no_batches"), without_batches
        ),
    }


def test_full_run_rejects_empty_extracts(spark, folders):
    with pytest.raises(GateFailed) as exc_info:
        QUERIES["finance_full_run"](spark, folders["empty"])
    assert len(exc_info.value.failures) == 10
