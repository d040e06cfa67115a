"""Read landed files as a stream, one micro-batch (increment) at a time.

Spark may replay the last micro-batch after a restart. To stay idempotent, each job writes a micro-batch
to a table part named after it, which a replay replaces. State is kept in warehouse tables and there
is no watermark, so late-arriving rows are never dropped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from closebook.sources.landing import SOURCE_FILE
from closebook.sources.schemas import Extract
from closebook.sources.table import Table
from closebook.sources.warehouse import Warehouse

MAX_PARTS = 64
"""A job's state table is compacted once it has more than this many uncompacted parts."""

Handler = Callable[[DataFrame, str], None]
"""Callback that takes a micro-batch DataFrame and its increment name (the zero-padded batch id)."""


@dataclass(frozen=True)
class Feed:
    """A streaming file source: a directory where upstream systems deliver Parquet files.

    Without a trigger ``interval`` such as ``"5 minutes"``, a job processes all available files and then stops.
    """

    path: str
    files_per_increment: int = 1000
    interval: str | None = None

    def stream(self, spark: SparkSession, extract: Extract) -> DataFrame:
        """Return a streaming DataFrame of landed rows, adding ``source_file``. Files are read regardless of age."""
        reader = spark.readStream.schema(extract.schema).options(
            recursiveFileLookup=True,
            maxFileAge="36500d",
            maxFilesPerTrigger=self.files_per_increment,
        )
        return reader.parquet(self.path).selectExpr("*", SOURCE_FILE)


def start_stream(
    warehouse: Warehouse, job: str, extract: Extract, feed: Feed, handler: Handler
) -> StreamingQuery:
    """Start or resume the streaming query for ``job``. Its checkpoint is stored in the warehouse it writes to."""
    spark = warehouse.spark
    view_name = f"increment_{uuid.uuid4().hex}"

    def process_in_main_session(batch_df: DataFrame, batch_id: int) -> None:
        # A micro-batch belongs to a cloned session; a global temp view exposes it to the session the tables use.
        batch_df.createOrReplaceGlobalTempView(view_name)
        try:
            handler(spark.table(f"global_temp.{view_name}"), f"{batch_id:010d}")
        finally:
            spark.catalog.dropGlobalTempView(view_name)

    trigger = (
        {"processingTime": feed.interval} if feed.interval else {"availableNow": True}
    )
    return (
        feed.stream(spark, extract)
        .writeStream.foreachBatch(process_in_main_session)
        .option("checkpointLocation", f"{warehouse.root}/control/streams/{job}")
        .trigger(**trigger)
        .start()
    )


def read_before_increment(
    table: Table, increment: str, around: DataFrame | None = None
) -> DataFrame:
    """Read a table as of just before a micro-batch, even if an interrupted attempt already wrote that batch.

    Passing the micro-batch's ids as ``around`` limits the scan to one partition per id plus the uncompacted parts.
    """
    compact_if_due(table, increment)
    return table.snapshot().before(increment).read(around)


def compact_if_due(table: Table, current_part: str) -> None:
    """Once the table exceeds ``MAX_PARTS``, compact the parts before the current one, which will not be replayed."""
    if len(table.snapshot().parts) > MAX_PARTS:
        table.compact(before=current_part)
