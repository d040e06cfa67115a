"""Models used by the learned judge.

Each model is a table of feature weights (``evidence``), fitted by aggregation and applied with a join.
Weights are log odds: positive values indicate a valid text and negative values an invalid one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.sql import sql
from closebook.operators.joins import lookup
from closebook.semantic.checks import CAUSE_AND_LINE, DESCRIPTION_AND_CAUSE, LEGAL_NAME

SMOOTHING = 2
"""Additive smoothing pseudo-count, applied at the base rate to shrink the weights of rare features towards zero."""

RARE_PAIRING_THRESHOLD = 0.35
"""Without reviews, a cause is implausible for a line if its rate there is below this fraction of its overall rate."""

REVIEW_EVIDENCE = 1.0
"""Log odds that one reviewed claim adds to a cause/line pair: enough to flip a borderline case, not a clear one."""

MIN_SIGNIFICANT_EXCESS = 3
"""Minimum co-occurrence z-score (standard deviations above chance) for a word to be associated with a cause."""

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_TRIGRAM_PATTERN = r"(?s)(?=(...))"
_SHAPE_SYMBOLS = {r"\p{Lu}+": "A", r"\p{Ll}+": "a", r"\p{Lo}+": "x", r"\p{N}+": "0"}


@dataclass(frozen=True)
class Model:
    """The feature extractor, fit function and failure message for one check.

    ``features`` returns rows with a hashed ``feature`` and its human-readable label, ``clue``.
    ``fit`` takes distinct texts with their ``records``, ``accepted`` and ``rejected`` counts, and
    returns the ``evidence`` per feature.
    """

    features: Callable[[DataFrame], DataFrame]
    fit: Callable[[DataFrame], DataFrame]
    issue: str


def _extract_name_features(names: DataFrame) -> DataFrame:
    """Extract each name's character trigrams, words and word shape, such as ``Aa Aa A.A.`` or ``0``."""
    shape = F.col("legal_name")
    for pattern, symbol in _SHAPE_SYMBOLS.items():
        shape = F.regexp_replace(shape, pattern, symbol)
    normalized_name = F.expr(
        "concat(' ', translate(lower(legal_name), '123456789', '000000000'), ' ')"
    )
    tokens = F.concat(
        F.regexp_extract_all(normalized_name, F.lit(_TRIGRAM_PATTERN), 1),
        F.regexp_extract_all(normalized_name, F.lit(_WORD_PATTERN), 0),
        F.array(F.concat(F.lit("shape "), shape)),
    )
    return names.withColumn("clue", F.explode(F.array_distinct(tokens))).withColumn(
        "feature", F.xxhash64("clue")
    )


def _fit_names(examples: DataFrame) -> DataFrame:
    """Fit Naive Bayes weights: each feature's log-likelihood ratio of accepted to rejected names."""
    return sql(
        f"""WITH counted AS (
            SELECT feature, sum(accepted) AS good, sum(rejected) AS bad,
                   (SELECT (sum(accepted) + 1) / (sum(accepted + rejected) + 2) FROM $examples) AS good_share
            FROM $features GROUP BY feature)
        SELECT feature, ln((good / good_share + {SMOOTHING}) / (bad / (1 - good_share) + {SMOOTHING})) AS evidence
        FROM counted""",
        examples=examples,
        features=_extract_name_features(examples.filter("accepted + rejected > 0")),
    )


def _extract_pairing_features(pairings: DataFrame) -> DataFrame:
    pair_columns = ("cause_of_loss", "line_of_business")
    return pairings.withColumns(
        {
            "feature": F.xxhash64(*pair_columns),
            "clue": F.concat_ws(" in ", *pair_columns),
        }
    )


def _fit_pairings(examples: DataFrame) -> DataFrame:
    """Fit a weight for each cause/line pair from its lift across all claims, adjusted by steward reviews."""
    return sql(
        f"""WITH causes AS (SELECT cause_of_loss, sum(records) AS of_cause FROM $pairings GROUP BY ALL),
        lines AS (SELECT line_of_business, sum(records) AS of_line FROM $pairings GROUP BY ALL)
        SELECT feature,
               records / of_line AS rate_in_line, of_cause / (SELECT sum(records) FROM $pairings) AS usual_rate,
               ln(rate_in_line / usual_rate / {RARE_PAIRING_THRESHOLD}) + (accepted - rejected) * {REVIEW_EVIDENCE} AS evidence
        FROM $pairings JOIN causes USING (cause_of_loss) JOIN lines USING (line_of_business)""",
        pairings=_extract_pairing_features(examples),
    )


def _extract_description_features(descriptions: DataFrame) -> DataFrame:
    """Tokenize the full description and pair each distinct word with the recorded cause."""
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("description"), F.lit(_WORD_PATTERN), 0)
    )
    words_df = descriptions.withColumn("word", F.explode(words))
    return words_df.withColumns(
        {"feature": F.xxhash64("word", "cause_of_loss"), "clue": F.col("word")}
    )


def _fit_descriptions(examples: DataFrame) -> DataFrame:
    """Fit word/cause weights (smoothed pointwise mutual information) from the recorded causes of all notices.

    Most recorded causes are correct, so they serve as labels. Records that stewards rejected do not count,
    and accepted ones count twice. One occurrence is subtracted (leave-one-out) so that an unreviewed notice
    cannot support its own label. Only words significantly associated with some cause get weights, so that
    a long quoted email thread cannot outweigh the sentence describing the loss.
    """
    cause_priors_df = sql(
        """SELECT cause_of_loss, sum(records) / (SELECT sum(records) FROM $examples) AS share
        FROM $examples GROUP BY cause_of_loss""",
        examples=examples,
    )
    cooccurrences_df = (
        _extract_description_features(examples)
        .groupBy("feature", "word", "cause_of_loss")
        .agg(F.expr("sum(records + accepted - rejected) AS together"))
    )
    return sql(
        f"""WITH counted AS (SELECT *, sum(together) OVER (PARTITION BY word) AS of_word FROM $pairs),
        tested AS (
            SELECT *, max(try_divide(together - of_word * share, sqrt(of_word * share))) OVER (PARTITION BY word)
                      AS greatest_excess
            FROM counted)
        SELECT feature, ln((greatest(together - 1, 0) / share + {SMOOTHING}) / (of_word - 1 + {SMOOTHING})) AS evidence
        FROM tested WHERE greatest_excess >= {MIN_SIGNIFICANT_EXCESS}""",
        pairs=lookup(cooccurrences_df, cause_priors_df, "cause_of_loss"),
    )


MODELS = {
    LEGAL_NAME.name: Model(
        _extract_name_features,
        _fit_names,
        "the name resembles those that stewards rejected",
    ),
    CAUSE_AND_LINE.name: Model(
        _extract_pairing_features,
        _fit_pairings,
        "this cause is out of place in this line of business",
    ),
    DESCRIPTION_AND_CAUSE.name: Model(
        _extract_description_features,
        _fit_descriptions,
        "the wording points to another cause",
    ),
}
