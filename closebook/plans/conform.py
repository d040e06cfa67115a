"""Clean raw rows by deduplicating to the latest version, converting types and applying data quality rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.conversions import finite
from closebook.functions.sql import literal, sql
from closebook.operators.layout import column_types, create_literal_df, union_all
from closebook.operators.rules import (
    FAILED,
    PASS_CONDITION,
    apply_rules,
    get_valid_rows,
    count_rule_outcomes,
)
from closebook.operators.versions import first_per_key, get_null_key_rows
from closebook.plans.entities import Entity

Tables = Mapping[Entity, DataFrame]
"""DataFrames for one pipeline stage, keyed by entity."""

Parents = Mapping[str, DataFrame]
"""Clean DataFrames keyed by entity name, used for referential integrity checks."""


def convert_columns(entity: Entity, df: DataFrame) -> DataFrame:
    """Convert the declared columns to their types and add derived columns. NaN and infinities become null."""

    def build_conversion_expr(name: str, data_type: str) -> str:
        conversion = entity.conversions.get(
            name, finite if data_type == "double" else None
        )
        return f"{conversion(name)} AS {name}" if conversion else name

    typed = df.selectExpr(
        *(
            build_conversion_expr(name, data_type)
            for name, data_type in column_types(entity.extract.schema).items()
        )
    )
    return typed.withColumns(
        {name: F.expr(expr) for name, expr in entity.derived.items()}
    )


def get_latest_records(entity: Entity, raw_df: DataFrame) -> DataFrame:
    """Return the latest record per key by ``extract_ts``. Tied rows are assumed to be exact duplicates."""
    return first_per_key(
        raw_df, entity.key, "extract_ts DESC", within=entity.version_scope
    )


def get_rows_to_validate(entity: Entity, raw_df: DataFrame) -> DataFrame:
    """Return the latest record per key plus all null-key rows, so that each null-key row is counted."""
    return get_latest_records(entity, raw_df).unionByName(
        get_null_key_rows(raw_df, entity.key)
    )


def validate_rows(entity: Entity, df: DataFrame, parents: Parents) -> DataFrame:
    """Convert column types and apply the entity's rules to every input row."""
    return apply_rules(convert_columns(entity, df), entity.rules, parents)


def judge(entity: Entity, raw_df: DataFrame, parents: Parents) -> DataFrame:
    """Convert and validate the rows selected by ``get_rows_to_validate``."""
    return validate_rows(entity, get_rows_to_validate(entity, raw_df), parents)


def clean(entity: Entity, raw_df: DataFrame, parents: Parents) -> DataFrame:
    """Return the latest records that pass all HIGH-severity rules, with no fallback to older versions."""
    return get_valid_rows(
        validate_rows(entity, get_latest_records(entity, raw_df), parents)
    )


def count_validation_results(validated_tables: Tables, *group_by: str) -> DataFrame:
    """Count the validation results of one or more entities in a single aggregation."""
    return count_rule_outcomes(
        _union_entities(validated_tables, *group_by, "failed_rules", "dq_status"),
        ["entity", *group_by],
    )


def _union_entities(tables: Tables, *columns: str) -> DataFrame:
    return union_all(
        df.selectExpr(f"{literal(entity.name)} AS entity", *columns)
        for entity, df in tables.items()
    )


def summary(raw_tables: Tables, validation_counts: DataFrame) -> DataFrame:
    """Break down raw row counts into superseded, quarantined and clean per entity, including empty entities."""
    entity_names = create_literal_df(
        validation_counts.sparkSession,
        [{"entity": entity.name} for entity in raw_tables],
        "entity string",
    )
    raw_counts = (
        _union_entities(raw_tables)
        .groupBy("entity")
        .agg(F.count("*").alias("delivered"))
    )
    return sql(
        f"""SELECT entity, coalesce(sum(delivered), 0) AS raw_rows,
               raw_rows - coalesce(sum(row_count), 0) AS superseded_rows,
               sum(IF({FAILED}, row_count, 0)) AS quarantined_rows,
               sum(IF({PASS_CONDITION}, row_count, 0)) AS clean_rows,
               sum(IF({PASS_CONDITION} AND failed_rules <> '', row_count, 0)) AS warned_rows,
               bigint(size(array_distinct(flatten(collect_set(split(nullif(failed_rules, ''), ',')))))) AS failing_rules
        FROM $figures GROUP BY entity""",
        figures=union_all([validation_counts, raw_counts, entity_names]),
    )


def union_quarantines(quarantines: Tables) -> DataFrame:
    """Union the quarantined rows of several entities, including the rules each row failed."""
    common_columns = ("source_system", "extract_ts", "failed_rules")
    return union_all(
        df.selectExpr(
            f"{literal(entity.name)} AS entity",
            f"{entity.key} AS record_id",
            *common_columns,
        )
        for entity, df in quarantines.items()
    )


def get_latest_results(quality_log: DataFrame) -> DataFrame:
    """Return the rule results of the most recently published run in the quality log."""
    return sql(
        "SELECT * FROM $log WHERE run_id = (SELECT max_by(run_id, published_at) FROM $log)",
        log=quality_log,
    )
