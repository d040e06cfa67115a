"""Streaming jobs that conform records and monitor data quality rule failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closebook.operators.joins import restrict
from closebook.operators.layout import align_to_schema, create_literal_df, union_all
from closebook.operators.merge import DELETE_FLAG
from closebook.operators.rules import summarize_rule_results
from closebook.operators.versions import get_null_key_rows
from closebook.plans import conform
from closebook.plans.batches import tag_as_base_load
from closebook.plans.entities import Entity
from closebook.run import Run
from closebook.session import map_concurrently
from closebook.sources.scratch import staged
from closebook.sources.warehouse import Warehouse
from closebook.streaming.feed import Feed, start_stream, read_before_increment

_VALIDATION_COLUMNS = {
    "failed_rules": "string",
    "dq_status": "string",
    "batch_id": "string",
}
_COUNTS_SCHEMA = "entity string, extract_month string, failed_rules string, dq_status string, row_count bigint"
_FAILURE_RATES_SCHEMA = """extract_month string, rule_id string, severity string, rows_evaluated bigint, rows_failed bigint,
    fail_rate double"""


def start_conform(
    warehouse: Warehouse, entity: Entity, feed: Feed, parents: conform.Parents, run: Run
) -> StreamingQuery:
    """Upsert into an entity's clean and quarantine tables as record versions arrive in any order.

    The latest version of a key is always in exactly one of the two tables, so their union determines
    whether an incoming version is newer. A record moves between them when its ``dq_status`` changes.
    """
    spark = warehouse.spark
    tables = {
        "PASS": warehouse.clean(entity.extract),
        "FAIL": warehouse.quarantine(entity.extract),
    }
    converted_df = conform.convert_columns(
        entity, create_literal_df(spark, [], entity.extract.schema)
    )
    for table in tables.values():
        table.create(dict(converted_df.dtypes) | _VALIDATION_COLUMNS)

    def process_increment(df: DataFrame, increment_id: str) -> None:
        stored_df = union_all(
            read_before_increment(table, increment_id, df.select(entity.key))
            for table in tables.values()
        )
        with staged(
            run.stamp(
                tag_as_base_load(_validate_new_versions(entity, df, stored_df, parents))
            )
        ) as updates_df:
            map_concurrently(
                spark,
                tables,
                lambda status: tables[status].put(
                    _get_changes_for_status(updates_df, status), [increment_id]
                ),
            )

    return start_stream(
        warehouse, f"conform_{entity.name}", entity.extract, feed, process_increment
    )


def _validate_new_versions(
    entity: Entity,
    incoming_df: DataFrame,
    stored_df: DataFrame,
    parents: conform.Parents,
) -> DataFrame:
    """Validate and return the versions newer than those stored, plus all rows with a null key."""
    existing_df = restrict(stored_df, incoming_df, entity.key).selectExpr(
        entity.key, "extract_ts AS known_ts", "dq_status AS previous_status"
    )
    newer_df = (
        conform.validate_rows(
            entity, conform.get_latest_records(entity, incoming_df), parents
        )
        .join(existing_df, entity.key, "left")
        .filter("known_ts IS NULL OR extract_ts > known_ts")
        .drop("known_ts")
    )
    return union_all(
        [
            newer_df,
            conform.validate_rows(
                entity, get_null_key_rows(incoming_df, entity.key), parents
            ),
        ]
    )


def _get_changes_for_status(updates_df: DataFrame, status: str) -> DataFrame:
    """Return the upserts and deletes for the table that stores records with the given status."""
    has_status = F.col("dq_status") == status
    changes_df = updates_df.filter(has_status | (F.col("previous_status") == status))
    return changes_df.withColumn(DELETE_FLAG, ~has_status).drop("previous_status")


def start_monitor(
    warehouse: Warehouse, entity: Entity, feed: Feed, parents: conform.Parents, run: Run
) -> StreamingQuery:
    """Maintain an entity's rule failure rates by extract month, across all rows received.

    Each increment appends a few counts per month to a counts table. Late-arriving rows therefore
    always count toward their own month, and previously processed rows are never read again.
    """
    counts_table = warehouse.table(f"control.{entity.name}_rule_tally")
    rates_table = warehouse.rule_monitor(entity.extract)
    counts_table.create(_COUNTS_SCHEMA)
    rates_table.create(_FAILURE_RATES_SCHEMA)

    def process_increment(df: DataFrame, increment_id: str) -> None:
        validated_df = conform.validate_rows(entity, df, parents).withColumn(
            "extract_month", F.expr("left(extract_ts, 7)")
        )
        previous_counts_df = read_before_increment(counts_table, increment_id)
        new_counts_df = counts_table.put(
            conform.count_validation_results({entity: validated_df}, "extract_month"),
            [increment_id],
        )
        summary_df = summarize_rule_results(
            previous_counts_df.unionByName(new_counts_df),
            {entity.name: entity.rules},
            by=["extract_month"],
        )
        rates_table.replace(
            run.stamp(align_to_schema(summary_df, _FAILURE_RATES_SCHEMA))
        )

    return start_stream(
        warehouse, f"monitor_{entity.name}", entity.extract, feed, process_increment
    )
