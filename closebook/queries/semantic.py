"""Queries for the advisory semantic checks on names, causes and descriptions, based on data steward reviews."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from closebook.jobs.semantic import (
    SemanticSettings,
    evaluate_all_rows,
    flag_rows,
    run_semantic_checks,
    evaluate_samples,
)
from closebook.operators.layout import union_all
from closebook.plans.book import Book
from closebook.run import Run, drop_run_metadata
from closebook.semantic.checks import (
    CAUSE_AND_LINE,
    CHECKS,
    DESCRIPTION_AND_CAUSE,
    LEGAL_NAME,
    Check,
    Judge,
)
from closebook.semantic.hosted import URL_SETTING, HostedJudge
from closebook.semantic.learned import LearnedJudge, evaluate_agreement
from closebook.session import map_concurrently
from closebook.sources.schemas import read_steward_reviews
from closebook.sources.scratch import materialize
from closebook.sources.warehouse import Warehouse


def _load_check_inputs(spark: SparkSession, folder: str, check: Check) -> DataFrame:
    """Materialize a check's input rows so they are conformed only once for both training and scoring."""
    book = Book(spark, folder)
    if check is DESCRIPTION_AND_CAUSE:
        return materialize(
            book.notices_with("cause_of_loss").select(
                check.key, "claim_id", *check.text_columns
            )
        )
    return materialize(check.subjects(book.clean))


def semantic_check_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run each of the three checks on a sample and return the logged results."""
    warehouse = Warehouse.temporary(spark)
    settings = SemanticSettings(LearnedJudge(read_steward_reviews(spark, folder)))
    run_semantic_checks(
        warehouse, partial(_load_check_inputs, spark, folder), settings, Run.start()
    )
    return drop_run_metadata(warehouse.semantic_log.read()).drop("judge")


def semantic_model_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate a sample per check with the configured hosted LLM, giving a reason for each flagged row.

    Raises ``ValueError`` if no endpoint is set in the Spark config.
    """
    judge = HostedJudge.configured(spark)
    if judge is None:
        raise ValueError(f"set {URL_SETTING} to the endpoint of a hosted model")
    load_inputs = partial(_load_check_inputs, spark, folder)
    return evaluate_samples(
        Warehouse.temporary(spark), load_inputs, SemanticSettings(judge), Run.start()
    )


def semantic_learned_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Score all rows of each check with the learned judge, reporting each flagged row's most negative feature."""
    judge = LearnedJudge(read_steward_reviews(spark, folder), explain=True)
    return evaluate_all_rows(
        Warehouse.temporary(spark),
        partial(_load_check_inputs, spark, folder),
        judge,
        Run.start(),
    )


def _judge_all(spark: SparkSession, folder: str, check: Check) -> DataFrame:
    inputs_df = _load_check_inputs(spark, folder, check)
    judge = LearnedJudge(read_steward_reviews(spark, folder))
    return flag_rows(
        Warehouse.temporary(spark), check, judge, inputs_df, inputs_df, Run.start()
    )


def semantic_legal_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return all clean parties, flagging names that are test entries, placeholders or gibberish."""
    return _judge_all(spark, folder, LEGAL_NAME).selectExpr(
        "party_id", "legal_name", "verdict AS is_valid", "flagged"
    )


def semantic_cause_line(spark: SparkSession, folder: str) -> DataFrame:
    """Return all clean claims, flagging causes of loss that are implausible for the line of business."""
    predictions_df = _judge_all(spark, folder, CAUSE_AND_LINE)
    return predictions_df.selectExpr(
        "claim_id",
        "cause_of_loss",
        "line_of_business",
        "verdict AS is_plausible",
        "flagged",
    )


def semantic_description_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Return all clean notices of loss, flagging descriptions that do not match the claim's recorded cause."""
    predictions_df = _judge_all(spark, folder, DESCRIPTION_AND_CAUSE)
    return predictions_df.selectExpr(
        "fnol_id", "claim_id", "cause_of_loss", "verdict AS is_consistent", "flagged"
    )


def semantic_judge_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure agreement between the learned judge and the held-out steward reviews."""
    prediction_dfs = map_concurrently(
        spark, CHECKS, lambda check: _judge_all(spark, folder, check)
    )
    reviews_df = read_steward_reviews(spark, folder)
    return union_all(
        evaluate_agreement(check, df, reviews_df)
        for check, df in zip(CHECKS, prediction_dfs, strict=True)
    )
