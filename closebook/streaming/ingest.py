"""Streaming raw ingestion with a balance audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closebook.functions.conversions import control_amount
from closebook.jobs.ingest import append, audit, log_and_gate
from closebook.run import Run
from closebook.sources.schemas import Extract
from closebook.sources.warehouse import Warehouse
from closebook.streaming.feed import Feed, start_stream


def start_raw_ingest(
    warehouse: Warehouse, extract: Extract, feed: Feed, run: Run
) -> StreamingQuery:
    """Append every landed row to the raw table exactly once, and audit each increment."""
    warehouse.raw(extract).create(extract.schema)

    def process_increment(df: DataFrame, increment_id: str) -> None:
        append_increment(warehouse, extract, df, increment_id, run)

    return start_stream(
        warehouse, f"raw_{extract.name}", extract, feed, process_increment
    )


def append_increment(
    warehouse: Warehouse, extract: Extract, df: DataFrame, increment_id: str, run: Run
) -> DataFrame:
    """Append one increment to the raw table, enforce the balance audit, and return the stored rows.

    Empty increments skip the audit: they would fail it on every restart and block the stream.
    """
    landed_df = df.withColumn("batch_id", F.lit(increment_id))
    load = append(warehouse, extract, landed_df, [increment_id], run)
    if not landed_df.isEmpty():
        log_and_gate(warehouse, audit([load]), [f"{extract.name}-{increment_id}"], run)
    return load.stored


def aggregate_daily_totals(extract: Extract, raw_df: DataFrame) -> DataFrame:
    """Return row counts and control totals by source system and extract day, for source reconciliation."""
    return raw_df.groupBy(
        "source_system", F.expr("left(extract_ts, 10) AS extract_day")
    ).agg(
        F.count("*").alias("row_count"),
        F.sum(F.expr(control_amount(extract.control_column))).alias("control_total"),
    )
