"""Type conversions for raw values. Malformed values become null instead of failing the job.

Each function takes a column name and returns a SQL expression.
"""

from __future__ import annotations

from closebook.functions.sql import literal

MONEY = "decimal(18,2)"
CONTROL_TOTAL = "decimal(38,6)"

_ISO_DATE_PATTERN = literal(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")

_SAFE_DIGITS = 15
"""Decimals with up to this many significant digits map to distinct doubles."""


def iso_date(text: str) -> str:
    """Parse a valid date in strict ``yyyy-MM-dd`` format, years 0001 to 9999. A plain cast is more lenient."""
    return f"IF({text} RLIKE {_ISO_DATE_PATTERN}, try_cast({text} AS date), NULL)"


def finite(number: str) -> str:
    """Replace NaN and infinite doubles with null."""
    return f"IF(abs({number}) < double('Infinity'), {number}, NULL)"


def money(number: str) -> str:
    """Round a double to cents, half away from zero. Non-finite or overflowing values become null."""
    return _as_decimal(number, 2, otherwise=f"try_cast({number} AS {MONEY})")


def rate(number: str) -> str:
    """Round a rate to three decimal places."""
    return f"try_cast({number} AS decimal(6,3))"


def control_amount(number: str) -> str:
    """Convert a double to a six-place decimal so control totals are exact regardless of summation order.

    The JVM formats some doubles above 1e15 with extra digits (2e23 as 1.9999999999999998e23).
    These use the shortest representation that round-trips to the same double.
    """
    format_exprs = [f"format_string('%.{places}e', {number})" for places in (14, 15)]
    round_trip_cases = " ".join(
        f"WHEN double({text}) = {number} THEN try_cast({text} AS {CONTROL_TOTAL})"
        for text in format_exprs
    )
    cast_expr = f"try_cast({number} AS {CONTROL_TOTAL})"
    rounded_expr = f"CASE WHEN {number} IS NULL OR abs({number}) < 1e15 THEN {cast_expr} {round_trip_cases} ELSE {cast_expr} END"
    return _as_decimal(number, 6, otherwise=rounded_expr)


def _as_decimal(number: str, places: int, otherwise: str) -> str:
    """Convert a double to decimal arithmetically, falling back to ``otherwise`` unless it is exact at ``places``.

    A cast gives the same result, but formats each double as a string and parses it back.
    """
    unscaled_value = f"rint({number} * 1e{places})"
    is_exact = f"abs({unscaled_value}) < 1e{_SAFE_DIGITS} AND {unscaled_value} / 1e{places} = {number}"
    return f"IF({is_exact}, CAST(bigint({unscaled_value}) AS decimal({_SAFE_DIGITS},0)) * 1e-{places}BD, {otherwise})"


def trimmed(text: str) -> str:
    """Trim leading and trailing spaces."""
    return f"trim({text})"


def code(text: str) -> str:
    """Convert a code to uppercase using Unicode rules."""
    return f"upper({text})"


def trimmed_code(text: str) -> str:
    """Trim a code and convert it to uppercase."""
    return code(trimmed(text))
