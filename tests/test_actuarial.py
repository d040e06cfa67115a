"""Tests for the chain ladder on a hand-calculated triangle, and for treaty recoveries against brute force."""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

from closebook.plans.actuarial import project_chain_ladder, calculate_treaty_recoveries
from closebook.queries.actuarial import ibnr_reserve_estimate
from tests.support import bag, create_dataframe, values


def test_chain_ladder_applies_historical_development_factors_to_recent_years(spark):
    marine_cells = [
        (2022, 0, 100),
        (2022, 2, 25),
        (2023, 0, 100),
        (2023, 1, 100),
        (2024, 0, 40),
    ]
    cells = [("Marine", *cell) for cell in marine_cells] + [
        (None, 2021, 1, 8),
        (None, 2024, 0, 3),
    ]
    schema = "line_of_business string, accident_year int, development_year int, incurred decimal(28,2)"
    assert set(bag(project_chain_ladder(create_dataframe(spark, schema, cells)))) == {
        ("Marine", 2022, 2, 125, 1.0, 125.0, 0.0),
        ("Marine", 2023, 1, 200, 1.25, 250.0, 50.0),
        ("Marine", 2024, 0, 40, 1.875, 75.0, 35.0),
        (None, 2021, 3, 8, 1.0, 8.0, 0.0),
        (None, 2024, 0, 3, 1.0, 3.0, 0.0),
    }


def test_ibnr_reserves_are_non_negative_on_edge_case_extracts(spark, odd_extracts):
    assert min(values(ibnr_reserve_estimate(spark, odd_extracts), "ibnr_reserve")) == 0


def test_treaty_recoveries_match_brute_force(spark):
    rng = random.Random(0)

    def random_date():
        return date(1969, 6, 1) + timedelta(rng.randrange(700))

    claims = [("Marine", random_date(), rng.randrange(200)) for _ in range(1500)]
    treaties = [
        (
            str(i),
            random_date(),
            rng.randrange(-5, 200),
            rng.choice([None, -1, 0, 1, 50]),
        )
        for i in range(99)
    ]
    expected = set()
    for treaty_id, inception_date, attachment, limit in treaties:
        excess_losses = [
            max(amount - max(attachment, 0), 0)
            for _, loss_date, amount in claims
            if 0 <= (loss_date - inception_date).days <= 364
        ]
        layer_losses = (
            excess_losses
            if limit in (None, -1)
            else [min(loss, limit) for loss in excess_losses]
        )
        expected.add(
            (
                treaty_id,
                len(layer_losses),
                sum(map(bool, layer_losses)),
                sum(layer_losses),
                Decimal(sum(layer_losses)) / 4,
            )
        )

    treaty_schema = "treaty_id string, inception_date date, attachment_point double, treaty_limit double"
    constant_columns = (
        "'XOL' AS treaty_type",
        "'Marine' AS line_of_business",
        "1 AS ceded_premium",
        "0.25D AS ceded_share",
    )
    claims_df = create_dataframe(
        spark,
        "line_of_business string, loss_date date, incurred_amount decimal(18,2)",
        claims,
    )
    result = calculate_treaty_recoveries(
        create_dataframe(spark, treaty_schema, treaties).selectExpr(
            "*", *constant_columns
        ),
        claims_df,
    )
    assert (
        set(bag(result.drop("treaty_type", "line_of_business", "ceded_premium")))
        == expected
    )
