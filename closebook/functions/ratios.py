"""Ratios rounded half away from zero from the exact quotient. Division by zero returns null.

Rounding a double, or a decimal quotient that Spark has already reduced to six places, can give the
wrong result near a tie. Reported ratios must not depend on this precision loss or on summation order.
"""

from __future__ import annotations

MAX_PLACES = 6


def ratio(dividend: str, divisor: str, places: int) -> str:
    """Divide two decimals or integers and return the rounded quotient as a double."""
    if not 0 <= places <= MAX_PLACES:
        raise ValueError(f"places must lie between 0 and {MAX_PLACES}")
    scaled = f"(({dividend}) * {10 ** (places + 1)}BD)"
    truncated = f"try_divide({scaled} - try_mod({scaled}, {divisor}), {divisor})"
    return f"double(round({truncated} / 10) / {10**places})"


def mean(column: str, places: int) -> str:
    """Build an aggregate expression for the mean of a decimal or integer column, ignoring nulls."""
    return ratio(f"sum({column})", f"count({column})", places)


def mean_of_doubles(column: str, places: int) -> str:
    """Build an aggregate expression for the mean of non-null doubles, each first rounded to nine places.

    Values of magnitude 1e15 or more lack that precision, so they are summed as doubles rather than dropped.
    """
    is_overflow = f"abs({column}) >= 1e15"
    decimal_value = f"IF({is_overflow}, NULL, try_cast({column} AS decimal(24,9)))"
    overflow_mean = f"try_divide(sum(IF({is_overflow}, {column}, NULL)) + double(coalesce(sum({decimal_value}), 0)), count({column}))"
    return f"coalesce(round({overflow_mean}, {places}), {mean(decimal_value, places)})"


def ratio_to_double(dividend: str, divisor: str, places: int) -> str:
    """Divide an amount by a double, optimized for row-level use on large tables.

    Uses floating-point division unless the quotient is within floating-point error of a rounding tie.
    Only those rows use the slower decimal division, with the divisor in its shortest decimal form.
    """
    scaled = f"(try_divide(double({dividend}), {divisor}) * {10**places})"
    is_near_tie = f"0.5 - abs({scaled} - rint({scaled})) <= abs({scaled}) * 1e-14"
    decimal_divisor = f"try_cast({divisor} AS decimal(32,12))"
    return f"""CASE WHEN {is_near_tie} AND double({decimal_divisor}) = {divisor} AND abs({scaled}) < 1e28
        THEN {ratio(dividend, decimal_divisor, places)} ELSE rint({scaled}) / {10**places} + 0 END"""


def unrounded_ratio(dividend: str, divisor: str) -> str:
    """Divide two amounts without rounding, using whole cents so equal quotients compare equal."""
    return f"try_divide(double(({dividend}) * 100), double(({divisor}) * 100))"
