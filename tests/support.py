"""Helpers for building small DataFrames and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_dataframe(
    spark: SparkSession, schema: str, rows: Sequence[tuple | dict]
) -> DataFrame:
    """Create a DataFrame with known size statistics from tuples or dicts."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def bag(rows: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only the given columns or expressions."""
    return Counter(
        map(tuple, (rows.selectExpr(*columns) if columns else rows).collect())
    )


def values(rows: DataFrame, column: str) -> list:
    """Collect one column or expression as a list, preserving row order."""
    return [value for (value,) in rows.selectExpr(column).collect()]


def run_duckdb(folder: str, query: str) -> pa.Table:
    """Run SQL in DuckDB, registering each raw extract in the folder as a view named after its file."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(folder).glob("raw_*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row and column order. Doubles are compared exactly."""
    assert sorted(actual.column_names) == sorted(expected.column_names)

    def to_multiset(table: pa.Table) -> Counter:
        columns = (table.column(name).to_pylist() for name in actual.column_names)
        return Counter(zip(*columns, strict=True))

    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"{actual.column_names}: surplus {unexpected[:3]}, missing {missing[:3]}"


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def get_plan_stages(rows: DataFrame) -> list[list[str]]:
    """Return the physical plan's operators, grouped by stage."""
    stages: list[list[str]] = [[]]
    stage_stack = [(-1, stages[0])]
    for line in get_physical_plan(rows).splitlines():
        operator = line.lstrip(" :+-")
        depth = len(line) - len(operator)
        stage_stack = [
            (stage_depth, operators)
            for stage_depth, operators in stage_stack
            if stage_depth < depth
        ]
        if operator.startswith(("Exchange", "BroadcastExchange")):
            stages.append([])
            stage_stack.append((depth, stages[-1]))
        stage_stack[-1][1].append(operator)
    return stages
