"""Synthetic text and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_dataframe

SYLLABLES = {
    "en": "th er on an ing ly st ed wh ea".split(),
    "de": "sch ung keit ein ü ö ver lich tz pf".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}
DOCUMENTS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "7",
    "\x00",
    "😀 é \xa0 ▁",
    "same row",
    "same row",
)


def generate_text(seed: object, num_words: int, language: str = "en") -> str:
    """Generate words from random syllables, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at zero."""
    return create_dataframe(spark, DOCUMENTS_SCHEMA, list(enumerate(texts))).coalesce(2)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's output or intermediate columns."""
    return df.selectExpr("*", *(f"'theirs' AS `{name}`" for name in names))


def collect_ordered(df: DataFrame, *columns: str) -> list:
    """Collect values ordered by ``doc_id``: scalars for one column, tuples for several."""
    sorted_rows = sorted(
        df.select("doc_id", *columns).collect(), key=lambda row: row[0]
    )
    return [row[1] if len(columns) == 1 else row[1:] for row in sorted_rows]


def run_duckdb_query(sf_dir: Path, query: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``sf_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in ("documents", "benchmark", "conversations"):
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{sf_dir / name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()
