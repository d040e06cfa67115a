"""A judge trained on data steward reviews and on the data being checked."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.ratios import ratio
from closebook.functions.sql import literal, sql
from closebook.operators.joins import lookup
from closebook.semantic.checks import TEXT_ID, Check
from closebook.semantic.models import MODELS
from closebook.sources.scratch import materialize, staged

IS_HOLDOUT = "review_id % 5 = 0"
"""Predicate for the holdout reviews, excluded from training so that ``evaluate_agreement`` is unbiased."""


@dataclass(frozen=True)
class LearnedJudge:
    """Evaluates the built-in checks. ``reviews`` has ``review_id``, ``check_name``, ``record_id`` and ``is_ok``.

    If ``explain`` is set, each issue also reports the text's most negative feature, which requires a sort.
    """

    reviews: DataFrame
    name: str = "learned"
    explain: bool = False

    def verdicts(
        self, check: Check, texts_df: DataFrame, population_df: DataFrame
    ) -> DataFrame:
        """Fit the check's model and score each text by summing its feature weights.

        Texts that are blank or have no known features get no verdict. Weights are integers, so the
        sum and the verdict are deterministic regardless of aggregation order.
        """
        model = MODELS[check.name]
        is_non_blank = " AND ".join(
            f"trim({column}) <> ''" for column in check.text_columns
        )
        with staged(
            self._examples(check, population_df.filter(is_non_blank))
        ) as examples_df:
            weights_df = materialize(
                model.fit(examples_df).selectExpr(
                    "feature", "bigint(rint(evidence * 1000)) AS weight"
                )
            )
        features_df = model.features(texts_df.filter(is_non_blank)).select(
            TEXT_ID, "feature", "clue"
        )
        worst_feature = F.min(
            F.when(F.isnotnull("weight"), F.struct("weight", "clue"))
        )["clue"]
        issue = (
            F.format_string("%s, above all '%s'", F.lit(model.issue), worst_feature)
            if self.explain
            else model.issue
        )
        return (
            lookup(features_df, weights_df, "feature")
            .groupBy(TEXT_ID)
            .agg(
                (F.sum("weight") >= 0).alias("verdict"),
                F.when(F.sum("weight") < 0, issue).alias("issue"),
            )
        )

    def _examples(self, check: Check, population_df: DataFrame) -> DataFrame:
        """Build training examples: each distinct text with its ``records``, ``accepted`` and ``rejected`` counts."""
        votes_df = (
            self.reviews.filter(
                f"check_name = {literal(check.name)} AND is_ok IS NOT NULL AND NOT ({IS_HOLDOUT})"
            )
            .groupBy(F.col("record_id").alias(check.key))
            .agg(F.expr("sum(IF(is_ok, 1, -1)) AS votes"))
        )
        return (
            population_df.join(votes_df, check.key, "left")
            .groupBy(*check.text_columns)
            .agg(
                F.count("*").alias("records"),
                F.expr("count_if(votes > 0) AS accepted"),
                F.expr("count_if(votes < 0) AS rejected"),
            )
        )


def evaluate_agreement(
    check: Check, predictions_df: DataFrame, reviews_df: DataFrame
) -> DataFrame:
    """Compare the ``flagged`` column with the holdout reviews, returning recall for bad and good records separately."""
    return sql(
        f"""WITH held_out AS (
            SELECT record_id, count_if(NOT is_ok) AS bad, count_if(is_ok) AS good
            FROM $reviews WHERE check_name = {literal(check.name)} AND {IS_HOLDOUT} GROUP BY record_id)
        SELECT {literal(check.name)} AS check_name,
               coalesce(sum(bad), 0) AS bad_records, coalesce(sum(good), 0) AS good_records,
               {ratio("sum(IF(flagged, bad, 0))", "sum(bad)", 4)} AS bad_flagged_share,
               {ratio("sum(IF(flagged, 0, good))", "sum(good)", 4)} AS good_passed_share
        FROM held_out JOIN $judged ON record_id = {check.key}""",
        reviews=reviews_df,
        judged=predictions_df,
    )
