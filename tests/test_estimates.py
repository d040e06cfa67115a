"""Tests comparing samples and approximate aggregates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from closebook.operators.layout import union_all
from closebook.operators.sampling import sample_rows
from closebook.queries import expected
from closebook.queries.analysis import (
    claim_lag_severity_quantiles,
    ledger_distinct_estimate,
)
from closebook.queries.products import open_claim_sample
from tests.support import run_duckdb, values


@pytest.fixture(params=["sample", "odd"])
def folder(request, data_dir, odd_extracts):
    return str(data_dir / "sf0.1") if request.param == "sample" else odd_extracts


def compute_exact_rows(folder, query):
    return run_duckdb(folder, expected.expand_sql(query)).to_pylist()


def test_approximate_quantiles_are_within_rank_tolerance(spark, folder):
    claims = compute_exact_rows(
        folder,
        "SELECT line_of_business, report_lag_days, incurred_amount FROM late_claim_upsert",
    )
    estimates = claim_lag_severity_quantiles(spark, folder).collect()
    assert {row.line_of_business: row.claims for row in estimates} == Counter(
        row["line_of_business"] for row in claims
    )
    for row in estimates:
        group_claims = [
            claim
            for claim in claims
            if claim["line_of_business"] == row.line_of_business
        ]
        for measure, column in (
            ("lag", "report_lag_days"),
            ("incurred", "incurred_amount"),
        ):
            sorted_values = sorted(
                claim[column] for claim in group_claims if claim[column] is not None
            )
            for percentile in (50, 90, 99):
                assert_near_rank(
                    row[f"{measure}_p{percentile}"], sorted_values, percentile / 100
                )


def assert_near_rank(estimate, sorted_values, quantile):
    if not sorted_values:
        assert estimate is None
        return
    ranks = range(
        bisect_left(sorted_values, estimate) + 1,
        bisect_right(sorted_values, estimate) + 1,
    )
    assert any(
        abs(rank - quantile * len(sorted_values)) <= 0.001 * len(sorted_values) + 1
        for rank in ranks
    )


def test_approximate_distinct_counts_are_within_five_percent(spark, folder):
    exact_counts = compute_exact_rows(
        folder,
        """SELECT line_of_business, left(posting_period, 4)::INTEGER AS posting_year, count(*) AS lines,
               count(DISTINCT source_ref) FILTER (ref_type = 'POLICY') AS policies,
               count(DISTINCT source_ref) FILTER (ref_type = 'CLAIM') AS claims
        FROM late_ledger_post GROUP BY ALL""",
    )
    approx_counts = ledger_distinct_estimate(spark, folder).collect()
    estimates = {(row.line_of_business, row.posting_year): row for row in approx_counts}
    assert len(estimates) == len(exact_counts)
    for exact in exact_counts:
        estimate = estimates[exact["line_of_business"], exact["posting_year"]]
        assert estimate.lines == exact["lines"]
        for column in ("policies", "claims"):
            assert abs(estimate[column] - exact[column]) <= 0.05 * exact[column]


def test_review_sample_contains_up_to_sixty_distinct_open_claims(spark, folder):
    eligible = compute_exact_rows(
        folder,
        "SELECT claim_id FROM conform_claim WHERE claim_status IN ('OPEN', 'REOPENED')",
    )
    sampled_ids = values(open_claim_sample(spark, folder), "claim_id")
    assert len(sampled_ids) == len(set(sampled_ids)) == min(60, len(eligible))
    assert set(sampled_ids) <= {row["claim_id"] for row in eligible}


def test_sample_depends_on_seed_not_partitioning(spark):
    def sample_ids(df, seed):
        return set(values(sample_rows(df, "id", 20, seed), "id"))

    df = spark.range(1000)
    assert sample_ids(df, 1) == sample_ids(df.repartition(3), 1) != sample_ids(df, 2)


def test_sampling_is_approximately_uniform_across_seeds(spark):
    df = spark.range(0, 10, numPartitions=1).selectExpr("concat('CLM', id) AS id")
    sample_counts = Counter(
        values(union_all(sample_rows(df, "id", 5, seed) for seed in range(60)), "id")
    )
    assert len(sample_counts) == 10 and all(
        15 <= count <= 45 for count in sample_counts.values()
    )
