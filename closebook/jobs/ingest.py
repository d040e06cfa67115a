"""Land extracts, load them unchanged into raw tables and enforce source-to-target balance checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.conversions import control_amount, money
from closebook.functions.sql import literal, recode
from closebook.operators import balance
from closebook.operators.layout import create_literal_df, union_all
from closebook.plans.batches import BASE_LOAD, tag_as_base_load
from closebook.run import Run
from closebook.session import map_concurrently
from closebook.sources.schemas import Extract
from closebook.sources.warehouse import Warehouse

LOAD_KEY = ("entity", "batch_id")
"""The columns that identify a load in the audit and exception logs."""

_AUDIT_GROUP_COLUMNS = (*LOAD_KEY, "control_column")


@dataclass(frozen=True)
class Load:
    """Source rows, target rows and load timestamps for one or more batches of an extract.

    Both DataFrames include ``batch_id``. A single-batch load can supply observed source metrics
    in ``reading`` to avoid rescanning the landed data.
    """

    extract: Extract
    batch_ids: Sequence[str]
    landed: DataFrame
    stored: DataFrame
    started_at: datetime
    ended_at: datetime
    reading: Sequence[Mapping[str, object]] = ()


def land(
    warehouse: Warehouse,
    extracts: Sequence[Extract],
    input_dir: str,
    *,
    partial: bool = False,
) -> None:
    """Write extracts to the landing zone. Unless ``partial``, source systems absent from them are removed."""
    spark = warehouse.spark
    landing = warehouse.landing
    map_concurrently(
        spark,
        extracts,
        lambda extract: landing.land(
            extract.name, extract.read(spark, input_dir), partial=partial
        ),
    )


def get_landing_inventory(
    warehouse: Warehouse, extracts: Sequence[Extract]
) -> DataFrame:
    """Return the landed row count and extraction time range for each entity and source system."""

    def read_source_metadata(extract: Extract) -> DataFrame:
        landed_df = warehouse.landing.read(extract.name, extract.schema)
        return landed_df.selectExpr(
            f"{literal(extract.name)} AS entity", "source_system", "extract_ts"
        )

    return (
        union_all(map_concurrently(warehouse.spark, extracts, read_source_metadata))
        .groupBy("entity", "source_system")
        .agg(
            F.count("*").alias("row_count"),
            F.min("extract_ts").alias("first_extract"),
            F.max("extract_ts").alias("last_extract"),
        )
    )


def ingest(
    warehouse: Warehouse,
    extracts: Sequence[Extract],
    run: Run,
    tolerance: Decimal = Decimal(0),
) -> dict[Extract, DataFrame]:
    """Overwrite each raw table with its landed data and return the stored rows, or raise ``GateFailed``."""

    def load_extract(extract: Extract) -> Load:
        started_at = _now()
        landed_df = tag_as_base_load(
            warehouse.landing.read(extract.name, extract.schema)
        )
        observer = balance.SourceMetricsObserver(
            landed_df, control_amount(_amount(extract))
        )
        raw_df = warehouse.raw(extract).replace(run.stamp(observer.rows))
        return Load(
            extract,
            [BASE_LOAD],
            landed_df,
            raw_df,
            started_at,
            _now(),
            observer.reading(),
        )

    loads = map_concurrently(warehouse.spark, extracts, load_extract)
    log_and_gate(warehouse, audit(loads, tolerance), [run.id], run)
    return {load.extract: load.stored for load in loads}


def append(
    warehouse: Warehouse,
    extract: Extract,
    landed_df: DataFrame,
    batch_ids: Sequence[str],
    run: Run,
) -> Load:
    """Append landed batches to a raw table and return the load for auditing."""
    started_at = _now()
    raw_df = warehouse.raw(extract).put(run.stamp(landed_df), batch_ids)
    return Load(extract, batch_ids, landed_df, raw_df, started_at, _now())


def audit(loads: Sequence[Load], tolerance: Decimal = Decimal(0)) -> DataFrame:
    """Reconcile landed data against stored rows and assign a balance status to each batch of each load."""

    def select_audit_columns(
        extract: Extract, df: DataFrame, *lineage_columns: str
    ) -> DataFrame:
        return df.selectExpr(
            f"{literal(extract.name)} AS entity",
            "batch_id",
            f"string({literal(extract.control_column)}) AS control_column",
            f"{_amount(extract)} AS control_amount",
            *lineage_columns,
        )

    def build_audit_key(load: Load, batch_id: str) -> dict[str, str | None]:
        return {
            "entity": load.extract.name,
            "batch_id": batch_id,
            "control_column": load.extract.control_column,
        }

    decimal_columns = {"control_amount": F.expr(control_amount("control_amount"))}
    target_df = union_all(
        select_audit_columns(load.extract, load.stored) for load in loads
    ).withColumns(decimal_columns)
    spark = target_df.sparkSession
    key_schema = dict.fromkeys(_AUDIT_GROUP_COLUMNS, "string")
    if all(load.reading for load in loads):
        source_metrics = [
            {**build_audit_key(load, *load.batch_ids), **row}
            for load in loads
            for row in load.reading
        ]
        source_df = create_literal_df(
            spark, source_metrics, key_schema | balance.SOURCE_METRICS_SCHEMA
        )
    else:
        landed_df = union_all(
            select_audit_columns(
                load.extract, load.landed, "source_system", "source_file"
            )
            for load in loads
        )
        source_df = landed_df.withColumns(decimal_columns)
    expected_keys = [
        build_audit_key(load, batch_id) for load in loads for batch_id in load.batch_ids
    ]
    reconciled_df = balance.reconcile(
        source_df,
        target_df,
        _AUDIT_GROUP_COLUMNS,
        create_literal_df(spark, expected_keys, key_schema),
    )
    timestamp_columns = {
        column: F.expr(
            recode(
                "entity", {load.extract.name: getattr(load, column) for load in loads}
            )
        )
        for column in ("started_at", "ended_at")
    }
    return balance.add_balance_status(reconciled_df, tolerance).withColumns(
        timestamp_columns
    )


def audit_copy(
    warehouse: Warehouse,
    extract: Extract,
    landed_df: DataFrame,
    copy_df: DataFrame,
    run: Run,
) -> None:
    """Reconcile an externally loaded copy of an extract to the cent, log the results and raise on failure.

    Each extraction date is treated as a separate load to help locate discrepancies.
    """

    def select_daily_audit_columns(df: DataFrame, *lineage_columns: str) -> DataFrame:
        return df.selectExpr(
            f"{literal(extract.name)} AS entity",
            "left(extract_ts, 10) AS batch_id",
            f"{literal(extract.control_column)} AS control_column",
            f"{money(extract.control_column)} AS control_amount",
            *lineage_columns,
        )

    reconciled_df = balance.reconcile(
        select_daily_audit_columns(landed_df, "source_system", "source_file"),
        select_daily_audit_columns(copy_df),
        _AUDIT_GROUP_COLUMNS,
    )
    timestamp_columns = {
        "started_at": F.lit(run.started_at),
        "ended_at": F.lit(datetime.now(UTC)),
    }
    log_and_gate(
        warehouse,
        balance.add_balance_status(reconciled_df).withColumns(timestamp_columns),
        [run.id],
        run,
    )


def log_and_gate(
    warehouse: Warehouse, audit_df: DataFrame, part_ids: Sequence[str], run: Run
) -> None:
    """Log audit results and control violations under ``part_ids`` before raising for any FAILED loads."""
    duration_sec = (F.unix_millis("ended_at") - F.unix_millis("started_at")) / 1000
    log_df = warehouse.audit_log.put(
        run.stamp(audit_df.withColumn("duration_sec", duration_sec)), part_ids
    )
    warehouse.exception_log.put(
        run.stamp(balance.find_control_violations(log_df, LOAD_KEY)), part_ids
    )
    balance.raise_on_failed_loads(log_df, LOAD_KEY)


def _amount(extract: Extract) -> str:
    return f"double({extract.control_column or 'NULL'})"


def _now() -> datetime:
    """Return the current UTC time truncated to milliseconds, the precision of reported durations."""
    now = datetime.now(UTC)
    return now.replace(microsecond=now.microsecond // 1000 * 1000)
