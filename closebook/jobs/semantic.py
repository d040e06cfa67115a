"""Run advisory semantic checks that flag rows for data steward review without modifying clean tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.ratios import ratio
from closebook.operators.joins import lookup
from closebook.operators.layout import union_all
from closebook.operators.sampling import sample_rows
from closebook.run import Run
from closebook.semantic.checks import CHECKS, TEXT_ID, Check, Judge
from closebook.session import map_concurrently
from closebook.sources.scratch import materialize
from closebook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

CheckInputProvider = Callable[[Check], DataFrame]
"""Callable that returns all input rows for a check."""


@dataclass(frozen=True)
class SemanticSettings:
    """The judge and per-check sample size. Sampling limits the cost of an expensive judge."""

    judge: Judge
    sample_rows: int = 200
    seed: int = 42
    checks: Sequence[Check] = CHECKS


def run_semantic_checks(
    warehouse: Warehouse,
    input_provider: CheckInputProvider,
    settings: SemanticSettings | None,
    run: Run,
) -> list[str]:
    """Evaluate a sample for each check, log the results, and return the names of checks that raised an error.

    Checks are disabled if ``settings`` is None. An error in one check does not stop the others or the run.
    """
    if settings is None:
        return []

    def try_run_check(check: Check) -> DataFrame | None:
        try:
            return _build_check_summary(
                check,
                settings,
                evaluate_check_sample(warehouse, check, input_provider, settings, run),
            )
        except Exception:
            logger.exception("semantic check %s was skipped", check.name)
            return None

    results = map_concurrently(warehouse.spark, settings.checks, try_run_check)
    completed = [result for result in results if result is not None]
    if completed:
        warehouse.semantic_log.put(run.stamp(union_all(completed)), [run.id])
    return [
        check.name
        for check, result in zip(settings.checks, results, strict=True)
        if result is None
    ]


def evaluate_samples(
    warehouse: Warehouse,
    input_provider: CheckInputProvider,
    settings: SemanticSettings,
    run: Run,
) -> DataFrame:
    """Evaluate a sample for each check, and return every sampled record with its text, verdict and issue."""

    def evaluate_check(check: Check) -> DataFrame:
        return _build_record_results(
            check,
            settings.judge,
            evaluate_check_sample(warehouse, check, input_provider, settings, run),
        )

    return union_all(map_concurrently(warehouse.spark, settings.checks, evaluate_check))


def evaluate_all_rows(
    warehouse: Warehouse, input_provider: CheckInputProvider, judge: Judge, run: Run
) -> DataFrame:
    """Evaluate all rows for each check, and return every record with its text, verdict and issue."""

    def evaluate_check(check: Check) -> DataFrame:
        df = input_provider(check)
        return _build_record_results(
            check, judge, flag_rows(warehouse, check, judge, df, df, run)
        )

    return union_all(map_concurrently(warehouse.spark, CHECKS, evaluate_check))


def _build_record_results(
    check: Check, judge: Judge, evaluated_df: DataFrame
) -> DataFrame:
    return evaluated_df.select(
        F.lit(check.name).alias("check_name"),
        F.col(check.key).alias("record_id"),
        F.to_json(F.struct(*check.text_columns)).alias("subject"),
        F.lit(judge.name).alias("judge"),
        "verdict",
        "flagged",
        "issue",
    )


def evaluate_check_sample(
    warehouse: Warehouse,
    check: Check,
    input_provider: CheckInputProvider,
    settings: SemanticSettings,
    run: Run,
) -> DataFrame:
    """Sample a check's input rows and return them with the verdicts from ``flag_rows``."""
    population_df = input_provider(check)
    sample_df = materialize(
        sample_rows(population_df, check.key, settings.sample_rows, settings.seed)
    )
    return flag_rows(warehouse, check, settings.judge, sample_df, population_df, run)


def _build_check_summary(
    check: Check, settings: SemanticSettings, evaluated_df: DataFrame
) -> DataFrame:
    return evaluated_df.select(
        F.lit(check.name).alias("check_name"),
        F.lit(check.entity.name).alias("entity"),
        F.lit(check.severity).alias("severity"),
        F.lit(",".join(check.text_columns)).alias("text_columns"),
        F.lit(settings.judge.name).alias("judge"),
        F.lit(settings.sample_rows).cast("bigint").alias("sample_rows"),
        F.count("*").alias("rows_evaluated"),
        F.count_if("flagged").alias("rows_flagged"),
        F.expr(f"coalesce({ratio('count_if(flagged)', 'count(*)', 6)}, 0)").alias(
            "flag_rate"
        ),
    )


def flag_rows(
    warehouse: Warehouse,
    check: Check,
    judge: Judge,
    df: DataFrame,
    population_df: DataFrame,
    run: Run,
) -> DataFrame:
    """Evaluate rows, overwrite the entity's flagged table, and return all rows with their verdicts.

    Texts are deduplicated before evaluation, and verdicts are materialized to avoid calling the judge again.
    Rows without a verdict are also flagged, so no row passes unchecked.
    """
    text_id = _text_hash(check)
    distinct_texts = (
        df.select(*check.text_columns).distinct().withColumn(TEXT_ID, text_id)
    )
    verdicts = materialize(judge.verdicts(check, distinct_texts, population_df))
    evaluated_df = lookup(
        df.withColumn(TEXT_ID, text_id), verdicts, TEXT_ID
    ).selectExpr(
        *df.columns,
        "verdict",
        "verdict IS NOT TRUE AS flagged",
        "IF(verdict IS NULL, 'no verdict could be given', issue) AS issue",
    )
    flagged_df = (
        evaluated_df.filter("flagged")
        .drop("flagged")
        .withColumn("check_name", F.lit(check.name))
    )
    warehouse.flagged(check.entity.extract).replace(run.stamp(flagged_df))
    return evaluated_df


def _text_hash(check: Check) -> Column:
    """Hash the text columns to 128 bits, making collisions unlikely even across billions of distinct texts."""
    hash_inputs = [*check.text_columns, *map(F.isnull, check.text_columns)]
    return F.concat_ws(
        "/", *(F.xxhash64(F.lit(seed), *hash_inputs).cast("string") for seed in (0, 1))
    )
