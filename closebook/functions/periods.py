"""Monthly accounting periods, formatted as ``yyyy-MM`` so string order matches chronological order."""

from __future__ import annotations


def period_of(day: str) -> str:
    """Return the period of a date, or null for a null date. Unlike ``date_format``, this is time zone independent."""
    return f"left(string({day}), 7)"


def first_day(period: str) -> str:
    """Return the first day of a period."""
    return f"date(concat({period}, '-01'))"
