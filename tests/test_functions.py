"""Tests for conversions, ratios and SQL literals, using Python's exact arithmetic as the reference."""

from __future__ import annotations

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from math import floor, inf, nan

import pytest

from closebook.functions import conversions
from closebook.functions.periods import first_day, period_of
from closebook.functions.ratios import mean_of_doubles, ratio, ratio_to_double
from closebook.functions.sql import literal, is_in, recode, sql
from tests.support import create_dataframe, values


def apply_conversion(spark, data_type, conversion, inputs):
    return values(
        create_dataframe(spark, f"value {data_type}", [(value,) for value in inputs]),
        conversion("value"),
    )


def round_half_away_from_zero(quotient: Fraction, places: int) -> float:
    units = floor(abs(quotient) * 10**places + Fraction(1, 2))
    return float(Fraction(units if quotient >= 0 else -units, 10**places))


def test_iso_date_parses_only_valid_dates_in_strict_format(spark):
    valid = ["0001-01-01", "1582-10-10", "2024-02-29", "9999-12-31"]
    invalid = [
        None,
        "",
        "0000-01-01",
        "2023-02-29",
        "2024-1-05",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05T00",
    ]
    invalid += ["+2024-01-05", "12024-01-05", "２０２４-01-05", "31/07/2024", "2024"]
    result = apply_conversion(spark, "string", conversions.iso_date, valid + invalid)
    assert result == [*map(date.fromisoformat, valid), *[None] * len(invalid)]


def test_money_rounds_decimal_representation_half_away_from_zero(spark):
    rng = random.Random(0)
    amounts = [
        1.005,
        2.675,
        -0.005,
        0.004,
        9e15,
        *(round(rng.uniform(-1e6, 1e6), 3) for _ in range(2000)),
    ]
    expected = [
        Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount in amounts
    ]
    assert apply_conversion(spark, "double", conversions.money, amounts) == expected


AMOUNT_TYPES = [
    (conversions.money, conversions.MONEY),
    (conversions.control_amount, conversions.CONTROL_TOTAL),
]


@pytest.mark.parametrize(("conversion", "kind"), AMOUNT_TYPES)
def test_whole_cent_amounts_skip_string_based_decimal_cast(spark, conversion, kind):
    def convert_without_cast(column):
        return conversion(column).replace(f"try_cast({column} AS {kind})", "NULL")

    amounts = [0.0, 0.07, -1.15, 17211.15, 999999999.99]
    assert apply_conversion(spark, "double", convert_without_cast, amounts) == [
        Decimal(repr(amount)) for amount in amounts
    ]


@pytest.mark.parametrize(("conversion", "kind"), AMOUNT_TYPES)
def test_amount_conversion_matches_try_cast_across_magnitudes_and_scales(
    spark, conversion, kind
):
    rng = random.Random(0)
    magnitudes_and_scales = [
        (exponent, places) for exponent in range(-3, 16) for places in range(9)
    ] * 50
    amounts = [
        round(rng.uniform(-1, 1) * 10**exponent, places)
        for exponent, places in magnitudes_and_scales
    ]
    edge_cases = [-0.0, 5e-324, 999999999.999999, 1e9, 9999999999999.99, 1e13]
    df = create_dataframe(
        spark, "value double", [(amount,) for amount in amounts + edge_cases]
    )
    assert df.selectExpr(f"{conversion('value')} AS value").dtypes == [("value", kind)]
    assert values(df, conversion("value")) == values(df, f"try_cast(value AS {kind})")


@pytest.mark.parametrize(
    "conversion", [conversions.money, conversions.rate, conversions.control_amount]
)
def test_invalid_amounts_become_null(spark, conversion):
    assert (
        apply_conversion(spark, "double", conversion, [None, nan, inf, -inf, 1e300])
        == [None] * 5
    )


def test_large_control_amounts_use_shortest_decimal_representation(spark):
    amounts = [2e23, -1e23, 2.82879384806159e17, 0.0000005]
    result = apply_conversion(spark, "double", conversions.control_amount, amounts)
    assert result == [
        Decimal("2e23"),
        Decimal("-1e23"),
        Decimal("2.82879384806159e17"),
        Decimal("0.000001"),
    ]


def test_trimmed_code_uppercases_unicode_and_trims_only_spaces(spark):
    codes = apply_conversion(
        spark, "string", conversions.trimmed_code, [" gemäß ", "\thigh", None]
    )
    assert codes == ["GEMÄSS", "\tHIGH", None]


def test_periods_keep_four_digit_years(spark):
    dates = [date(1, 1, 31), date(2026, 12, 1), None]
    assert apply_conversion(spark, "date", period_of, dates) == [
        "0001-01",
        "2026-12",
        None,
    ]
    assert apply_conversion(spark, "string", first_day, ["0001-01", None]) == [
        date(1, 1, 1),
        None,
    ]


@pytest.mark.parametrize("places", [0, 1, 4, 6])
def test_ratios_are_rounded_from_the_exact_quotient(spark, places):
    rng = random.Random(places)
    tie_divisor = 2 * 10**places
    cents = [
        (rng.randint(-(10**12), 10**12), rng.randint(1, 10**9)) for _ in range(300)
    ]
    cents += [
        (sign * (10**14 + offset), 10**14 * tie_divisor)
        for sign in (1, -1)
        for offset in (-1, 0, 1)
    ]
    cents += [(3, -tie_divisor), (0, 5)]
    rows = [
        (Decimal(numerator).scaleb(-2), Decimal(denominator).scaleb(-2))
        for numerator, denominator in cents
    ]
    df = create_dataframe(
        spark,
        "a decimal(38,2), b decimal(38,2)",
        [*rows, (Decimal(1), Decimal(0)), (None, Decimal(1))],
    )
    expected = [
        round_half_away_from_zero(Fraction(numerator, denominator), places)
        for numerator, denominator in cents
    ]
    assert values(df, ratio("a", "b", places)) == [*expected, None, None]


def test_ratio_to_double_rounds_ties_exactly(spark):
    rng = random.Random(0)
    divisors = [16.0, 0.032, 3.0, -8.0, 20000.0, 1234.56]
    rows = [
        (Decimal(rng.randint(0, 10**7)).scaleb(-2), rng.choice(divisors))
        for _ in range(3000)
    ]
    expected = [
        round_half_away_from_zero(Fraction(amount) / Fraction(repr(divisor)), 4)
        for amount, divisor in rows
    ]
    df = create_dataframe(
        spark,
        "a decimal(18,2), b double",
        [*rows, (Decimal(1), 0.0), (Decimal(1), 1e300)],
    )
    assert values(df, ratio_to_double("a", "b", 4)) == [*expected, None, 0.0]


def test_mean_of_doubles_rounds_ties_exactly(spark):
    assert apply_conversion(
        spark, "double", lambda column: mean_of_doubles(column, 3), [0.1, 0.201, None]
    ) == [0.151]


def test_ratio_rejects_more_decimal_places_than_spark_retains():
    with pytest.raises(ValueError, match="places"):
        ratio("a", "b", 7)


def test_literals_round_trip_through_sql(spark):
    samples = [
        "it's",
        "back\\slash",
        "${spark.app.name} $rows",
        "{rows}",
        "a\nb",
        "",
        None,
        True,
        7,
        date(2026, 1, 2),
    ]
    df = create_dataframe(spark, "id int", [(1,)])
    assert (
        list(
            sql(
                f"SELECT {', '.join(map(literal, samples))} FROM $rows", rows=df
            ).first()
        )
        == samples
    )


def test_literal_rejects_unsupported_types():
    with pytest.raises(TypeError, match="list"):
        literal(["a"])


def test_empty_lists_and_mappings_produce_valid_sql(spark):
    df = create_dataframe(spark, "id int", [(1,)])
    result_df = df.selectExpr(
        is_in("id", []), recode("id", {}), recode("id", {1: "one"})
    )
    assert tuple(result_df.first()) == (False, None, "one")


@pytest.mark.parametrize(
    ("inputs", "mean"), [([1e30, 0.5, None], 5e29), ([1e30, -1e30, 1.5], 0.5)]
)
def test_mean_of_doubles_includes_values_that_overflow_decimal(spark, inputs, mean):
    assert apply_conversion(
        spark, "double", lambda column: mean_of_doubles(column, 3), inputs
    ) == [mean]
