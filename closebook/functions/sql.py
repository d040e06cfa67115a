"""Helpers for running Spark SQL on DataFrames and rendering Python values as SQL literals."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from string import Template
from typing import TypeVar

from pyspark.sql import DataFrame

Rows = TypeVar("Rows", DataFrame, str)
"""A DataFrame, or SQL text that is resolved again on every read."""


def sql(statement: str, **tables: Rows) -> Rows:
    """Run ``spark.sql`` with ``$name`` DataFrame placeholders instead of ``{name}`` to keep f-strings readable.

    If given table names instead of DataFrames, return the substituted SQL for use in a view definition.
    """
    if all(isinstance(table, str) for table in tables.values()):
        return Template(statement).substitute(tables)
    spark = next(iter(tables.values())).sparkSession
    escaped = statement.replace("{", "{{").replace("}", "}}")
    return spark.sql(
        Template(escaped).substitute({name: f"{{{name}}}" for name in tables}), **tables
    )


def literal(value: object) -> str:
    """Render a string, number, boolean, date, datetime or ``None`` as a SQL literal.

    Dollar signs are also escaped to prevent variable substitution by ``sql`` or Spark.
    """
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", r"\\").replace("'", r"\'").replace("$", r"\044")
            + "'"
        )
    if isinstance(value, datetime):
        return f"TIMESTAMP'{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, int | float | Decimal):
        return str(value)
    raise TypeError(f"a {type(value).__name__} has no SQL literal")


def is_in(column: str, values: Iterable[object]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"{column} IN ({in_list})" if in_list else "false"


def recode(column: str, mapping: Mapping[object, object]) -> str:
    """Build a ``CASE`` expression that applies ``mapping`` to a column. Unmapped values become null."""
    branches = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return f"CASE {column} {branches} END" if branches else "NULL"
