"""Helpers for aligning DataFrames to a schema: column names, order and types."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebook.functions.conversions import MONEY, iso_date, money
from closebook.functions.sql import literal

SchemaSpec = str | Mapping[str, str]
"""A schema as a DDL string (``"id string, amount double"``) or a mapping from column name to SQL type."""

_CONVERSIONS = {("string", "date"): iso_date, ("double", MONEY): money}


def column_types(schema: SchemaSpec) -> dict[str, str]:
    """Return a mapping from column name to SQL type, in schema order."""
    return dict(_fields(schema) if isinstance(schema, str) else schema)


@cache
def _fields(columns: str) -> tuple[tuple[str, str], ...]:
    return tuple(
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(columns)
    )


def to_ddl(schema: SchemaSpec) -> str:
    """Return the schema as a DDL string."""
    return (
        schema
        if isinstance(schema, str)
        else ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
    )


def align_to_schema(df: DataFrame, schema: SchemaSpec) -> DataFrame:
    """Align columns to ``schema`` by name: cast existing columns, fill missing ones with null and drop extras."""
    source_types = dict(df.dtypes)

    def build_cast_expr(name: str, dtype: str) -> str:
        if name not in source_types:
            return f"CAST(NULL AS {dtype})"
        convert = _CONVERSIONS.get((source_types[name], dtype))
        return convert(f"`{name}`") if convert else f"try_cast(`{name}` AS {dtype})"

    return df.selectExpr(
        *(
            f"{build_cast_expr(name, dtype)} AS `{name}`"
            for name, dtype in column_types(schema).items()
        )
    )


def with_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Add missing columns and fill nulls using default SQL expressions. Non-null values are preserved."""
    existing_columns = set(df.columns)
    fill_exprs = {
        name: f"coalesce(`{name}`, {value})" if name in existing_columns else value
        for name, value in defaults.items()
    }
    return df.withColumns({name: F.expr(value) for name, value in fill_exprs.items()})


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: SchemaSpec
) -> DataFrame:
    """Build a small typed DataFrame from Python config values using SQL literals. Missing keys become null.

    Unlike ``createDataFrame``, this needs no Python worker, and Spark knows that the result is small.
    """
    types = column_types(schema)
    records = ", ".join(
        f"struct({', '.join(literal(row.get(name)) for name in types)})" for row in rows
    )
    source = (
        f"inline(array({records}))"
        if records
        else f"VALUES ({', '.join(['NULL'] * len(types))}) WHERE false"
    )
    cast_exprs = (
        f"CAST(col{position} AS {dtype}) AS `{name}`"
        for position, (name, dtype) in enumerate(types.items(), 1)
    )
    return spark.sql(f"SELECT {', '.join(cast_exprs)} FROM {source}")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
