"""Source-to-target reconciliation of loads using row counts and exact control totals."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from closebook.errors import GateFailed
from closebook.functions.conversions import CONTROL_TOTAL
from closebook.functions.sql import sql
from closebook.operators.layout import union_all, with_defaults

SOURCE_METRICS_SCHEMA = {
    "source_system": "string",
    "source_file": "string",
    "folder": "string",
    "file_count": "bigint",
    "row_count": "bigint",
    "control_amount": CONTROL_TOTAL,
}
"""Schema of the rows returned by ``SourceMetricsObserver.reading``."""

_SINGLE_ROW_DEFAULTS = {"folder": "string(NULL)", "file_count": "0L", "row_count": "1L"}


class SourceMetricsObserver:
    """Collects Parquet source metrics during the first action on ``rows``, so reconciliation needs no second scan.

    ``source_df`` holds all rows of the files, and ``amount`` is the SQL expression to sum. The size of the
    collected metrics grows only with the number of source systems.
    """

    def __init__(self, source_df: DataFrame, amount: str):
        is_first = F.expr(
            "_metadata.row_index = 0" if source_df.inputFiles() else "false"
        )
        folder = F.regexp_replace("source_file", "/[^/]*$", "")
        # Parsing every row's path would cost more than the scan it saves. Named source systems have their own files.
        origin = F.when(
            F.expr("_is_first OR coalesce(source_system, '') = ''"),
            F.struct("source_system", folder),
        )
        metrics = (
            F.count("*").alias("row_count"),
            F.count_if("_is_first").alias("file_count"),
            # An observation cannot raise, so any overflow is reported by the target-side sum instead.
            F.try_sum("_amount").cast("string").alias("control_amount"),
            F.collect_set("source_system").alias("senders"),
            F.collect_set(origin).alias("origins"),
        )
        temp_columns = {"_is_first": is_first, "_amount": F.expr(amount)}
        self._observation = Observation()
        self.rows = (
            source_df.withColumns(temp_columns)
            .observe(self._observation, *metrics)
            .drop(*temp_columns)
        )

    def reading(self) -> list[dict[str, object]]:
        """Return a totals row plus one row per source system and folder. Blocks until the action on ``rows`` completes.

        The result is empty if a source system appears only inside other systems' files.
        """
        totals = dict(self._observation.get)
        source_systems = totals.pop("senders")
        origins = totals.pop("origins")
        if set(source_systems) - {system for system, _ in origins}:
            return []
        return [
            totals,
            *(
                {"source_system": system, "folder": folder, "row_count": 0}
                for system, folder in origins
            ),
        ]


def reconcile(
    source_df: DataFrame,
    target_df: DataFrame,
    load_keys: Sequence[str],
    expected_df: DataFrame | None = None,
) -> DataFrame:
    """Count the rows and sum ``control_amount`` per load in the source and target, scanning each once.

    ``load_keys`` names the columns that identify a load; the source also has ``source_system`` and
    ``source_file``. Loads listed in ``expected_df`` get a row even if both sides are empty, so missing
    deliveries are detected. Metrics from a ``SourceMetricsObserver`` can be passed instead of the source rows.
    """
    metric_columns = [
        name for name in _SINGLE_ROW_DEFAULTS if name in source_df.columns
    ]
    sides = [
        source_df.selectExpr(
            *load_keys,
            "'source' AS side",
            "control_amount",
            "source_system",
            "source_file",
            *metric_columns,
        ),
        target_df.selectExpr(*load_keys, "'target' AS side", "control_amount"),
        *([] if expected_df is None else [expected_df]),
    ]
    keys_sql = ", ".join(load_keys)
    return sql(
        f"""WITH per_file AS (
            SELECT {keys_sql}, side, source_system, source_file, folder,
                   sum(file_count) AS metered_files, sum(row_count) AS row_count, sum(control_amount) AS total
            FROM $sides GROUP BY ALL)
        SELECT {keys_sql},
               array_join(sort_array(collect_set(source_system)), ',') AS source_systems,
               array_join(sort_array(collect_set(struct(
                   source_system, coalesce(folder, regexp_replace(source_file, '/[^/]*$$', '')) AS path))).path, ';')
                   AS landing_paths,
               count(DISTINCT source_file) + sum(metered_files) AS file_count,
               sum(IF(side = 'source', row_count, 0)) AS source_row_count,
               sum(IF(side = 'target', row_count, 0)) AS target_row_count,
               sum(IF(side = 'source', total, NULL)) AS source_control_total,
               sum(IF(side = 'target', total, NULL)) AS target_control_total
        FROM per_file GROUP BY {keys_sql}""",
        sides=with_defaults(union_all(sides), _SINGLE_ROW_DEFAULTS),
    )


def add_balance_status(
    loads_df: DataFrame, tolerance: Decimal = Decimal(0)
) -> DataFrame:
    """Add variances, ``status`` and ``message`` to reconciled loads, which must include ``control_column``.

    The status is FAILED for an empty target or a row count mismatch, and WARN if the control totals
    differ by more than ``tolerance``, a fraction of the source total.
    """
    max_variance = (
        f"{tolerance:f}BD * coalesce(nullif(abs(source_control_total), 0), 1)"
    )
    return sql(
        f"""WITH compared AS (
            SELECT *,
                   source_row_count - target_row_count AS row_variance,
                   source_control_total - coalesce(target_control_total, 0) AS control_total_variance,
                   row_variance = 0 AS rows_balanced,
                   abs(control_total_variance) <= {max_variance} AS control_total_balanced
            FROM $loads)
        SELECT *,
               CASE WHEN target_row_count = 0 OR NOT rows_balanced THEN 'FAILED'
                    WHEN NOT control_total_balanced THEN 'WARN'
                    ELSE 'SUCCESS' END AS status,
               IF(status = 'SUCCESS', 'balanced', concat_ws('; ',
                   IF(target_row_count = 0, 'no rows ingested', NULL),
                   IF(NOT rows_balanced, concat('row-count imbalance (', {_format_signed("row_variance")}, ')'), NULL),
                   IF(NOT control_total_balanced,
                      concat('control-total variance ', {_format_signed("control_total_variance")}, ' on ', control_column),
                      NULL))) AS message
        FROM compared""",
        loads=loads_df,
    )


def _format_signed(number: str) -> str:
    return f"concat(IF({number} > 0, '+', ''), string({number}))"


def find_control_violations(audit_df: DataFrame, load_keys: Sequence[str]) -> DataFrame:
    """Return one row per audited load and violated control, with the expected and actual values."""
    return sql(
        f"""SELECT {", ".join(load_keys)}, control.* EXCEPT (breached)
        FROM $audit LATERAL VIEW stack(3,
            target_row_count = 0, 'EMPTY_INGESTION', 'HIGH', '> 0 rows', '0',
            'the load stored nothing',

            NOT rows_balanced, 'ROW_COUNT_BALANCE', 'HIGH', string(source_row_count), string(target_row_count),
            concat('source minus target is ', {_format_signed("row_variance")}, ' rows'),

            NOT control_total_balanced, 'CONTROL_TOTAL_BALANCE', 'MEDIUM',
            string(source_control_total), string(target_control_total),
            concat('source minus target is ', {_format_signed("control_total_variance")}, ' in ', control_column)
        ) control AS breached, control_name, severity, expected, actual, message
        WHERE breached""",
        audit=audit_df,
    )


def raise_on_failed_loads(audit_df: DataFrame, load_keys: Sequence[str]) -> None:
    """Raise ``GateFailed`` listing any FAILED loads; warnings are ignored. ``audit_df`` has one row per load."""
    failed_loads = (
        audit_df.filter("status = 'FAILED'")
        .selectExpr(f"concat_ws(' ', {', '.join(load_keys)})", "message")
        .collect()
    )
    if failed_loads:
        raise GateFailed(dict(failed_loads))
