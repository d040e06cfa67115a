"""Quality rules with adaptive limits per language and source.

Long words are normal in German and symbols are normal on a programming forum, so one fixed threshold
cannot suit both. Each signal is summarized per group in a quantile sketch with logarithmic buckets
(DDSketch; Masson et al., VLDB 2019). A document fails if it lies far outside its group's interquartile
range (IQR). Unlike a fixed percentile cutoff, this removes nothing from a group without outliers.

    text_stats = compute_text_stats(docs)
    limits = compute_adaptive_limits(sketch_signals(text_stats))
    valid_docs = apply_quality_limits(text_stats, limits).where("kept")

A sketch is a table of counts. It is built with partial aggregation, merges exactly by addition, and
does not depend on row order. Materialize ``text_stats`` to avoid computing it twice.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm.arrays import numbered, segment_sums
from closebook.llm.frames import unique_column_name, sanitize_text
from closebook.llm.tasks import Columns, add_computed_columns
from closebook.llm.words import CAPITAL, Shingles, Words, between_spaces
from closebook.sources.scratch import materialize, staged

GROUP_COLUMNS = ("lang", "source")
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

RELATIVE_ERROR = 0.01
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = -(1 << 30)

_COUNTS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_capitals long, n_lines long, n_dup_lines long,
    n_repeat_words long"""


@dataclass(frozen=True)
class Signal:
    """A quality signal defined as the ratio of two counts. ``least_spread`` is the minimum IQR used for a group.

    Without that minimum, a signal that is zero for most documents would reject every nonzero value.
    """

    name: str
    dividend: str
    divisor: str
    least_spread: float
    may_be_too_low: bool = False

    @property
    def value(self) -> Column:
        """The ratio, or null for a text with no words."""
        return F.try_divide(self.dividend, self.divisor)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.75, may_be_too_low=True),
    Signal("symbol_share", "n_symbols", "word_chars", 0.01),
    Signal("capital_share", "n_capitals", "word_chars", 0.05),
    Signal("duplicate_line_share", "n_dup_lines", "n_lines", 0.1),
    Signal("repeated_word_share", "n_repeat_words", "n_words", 0.08),
)


def compute_text_stats(docs: DataFrame, *, text_column: str = "text") -> DataFrame:
    """Add exact counts over each full text and a ``base_failed`` flag, replacing columns with the same names.

    Words are delimited by ASCII whitespace, and a null text has none. ``word_chars`` counts code
    points in words, ``n_symbols`` those in ``SYMBOLS`` and ``n_capitals`` the uppercase letters.
    ``n_lines`` counts non-blank lines and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by a repeated 8-gram. ``base_failed`` flags texts
    that fail regardless of group: fewer than 20 words, or more than 30% repeated words.
    """
    word_count = F.col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )
    return add_computed_columns(
        docs, sanitize_text(text_column), _compute_counts, _COUNTS_SCHEMA
    ).withColumn("base_failed", base_failed)


def sketch_signals(
    text_stats: DataFrame, *, group_columns: Sequence[str] = GROUP_COLUMNS
) -> DataFrame:
    """Count non-blank documents by ``group``, ``signal`` and ``bucket``. Null is a valid group value."""
    signal_values = F.array(
        *(
            F.struct(F.lit(signal.name).alias("signal"), signal.value.alias("value"))
            for signal in SIGNALS
        )
    )
    bucket = F.coalesce(
        F.ceil(F.log("value") / math.log(_BUCKET_GROWTH_FACTOR)).cast("int"),
        F.lit(_ZERO_BUCKET),
    )
    return (
        text_stats.filter("n_words > 0")
        .select(_group(group_columns).alias("group"), F.inline(signal_values))
        .groupBy("group", "signal", bucket.alias("bucket"))
        .agg(F.count("*").alias("documents"))
    )


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge sketches by summing their bucket counts, for example to add a daily batch to a stored sketch."""
    combined = reduce(DataFrame.unionByName, sketches)
    return combined.groupBy("group", "signal", "bucket").agg(
        F.sum("documents").alias("documents")
    )


def sketch_quantiles(sketches: DataFrame, **ranks: float) -> DataFrame:
    """Return ``documents`` and each named quantile, within ``RELATIVE_ERROR``, per ``group`` and ``signal``."""
    window = Window.partitionBy("group", "signal")
    bucket_value = (
        2 * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    cumulative_fraction = F.sum("documents").over(window.orderBy("bucket")) / F.sum(
        "documents"
    ).over(window)
    quantiles = (
        F.min(F.when(F.col("reached") >= rank, bucket_value)).alias(name)
        for name, rank in ranks.items()
    )
    by_sketch = sketches.withColumn("reached", cumulative_fraction).groupBy(
        "group", "signal"
    )
    return by_sketch.agg(F.sum("documents").alias("documents"), *quantiles)


def compute_adaptive_limits(
    sketches: DataFrame, *, iqr_multiplier: float = 3.0, min_documents: int = 50
) -> DataFrame:
    """Compute and materialize a ``limits`` map per ``group``, from signal to ``low`` and ``high`` bounds.

    The bounds lie ``iqr_multiplier`` IQRs beyond the quartiles. A group with fewer than ``min_documents``
    falls back to a wider ``scope``: the merged sketches of its language or, if that also has too few
    documents, of the whole corpus.
    """
    scope = F.explode(
        F.transform(
            F.sequence(F.lit(0), F.size("group")),
            lambda depth: F.slice("group", 1, depth),
        )
    )
    min_iqrs = F.create_map(
        *(
            F.lit(item)
            for signal in SIGNALS
            for item in (signal.name, signal.least_spread)
        )
    )
    margin = iqr_multiplier * F.greatest(
        F.col("upper") - F.col("lower"), min_iqrs[F.col("signal")]
    )
    has_lower_bound = F.col("signal").isin(
        [signal.name for signal in SIGNALS if signal.may_be_too_low]
    )
    bounds = F.struct(
        F.when(has_lower_bound, F.col("lower") - margin).alias("low"),
        (F.col("upper") + margin).alias("high"),
    )

    with staged(sketches) as staged_sketches:
        scope_sketches = merge_sketches(
            staged_sketches.select(
                scope.alias("group"), "signal", "bucket", "documents"
            )
        )
        limits_by_scope = (
            sketch_quantiles(scope_sketches, lower=0.25, upper=0.75)
            .filter((F.col("documents") >= min_documents) | (F.size("group") == 0))
            .groupBy(F.col("group").alias("scope"))
            .agg(
                F.map_from_entries(F.collect_list(F.struct("signal", bounds))).alias(
                    "limits"
                )
            )
        )
        with staged(limits_by_scope) as staged_limits:
            candidates = (
                staged_sketches.select("group")
                .distinct()
                .withColumn("scope", scope)
                .join(staged_limits, "scope")
            )
            most_specific = (
                F.max_by(name, F.size("scope")).alias(name)
                for name in ("scope", "limits")
            )
            return materialize(candidates.groupBy("group").agg(*most_specific))


def apply_quality_limits(
    text_stats: DataFrame,
    limits: DataFrame,
    *,
    group_columns: Sequence[str] = GROUP_COLUMNS,
) -> DataFrame:
    """Join each row to its group's limits and add ``outliers`` (the out-of-bounds signals) and ``kept``.

    ``kept`` is true if a row has no outliers and is not ``base_failed``, so it is false for null and empty texts.
    A value equal to a limit passes, as does any value in a group without limits. No rows are added or
    dropped, and existing columns with these two names are replaced. Spark broadcasts the limits if they are
    small, and otherwise splits skewed partitions.
    """
    group_key_column = unique_column_name(text_stats, "group")
    limits_column = unique_column_name(text_stats, "limits")

    def flag_outlier(signal: Signal) -> Column:
        bounds = F.col(limits_column)[signal.name]
        return F.when(
            (signal.value < bounds["low"]) | (signal.value > bounds["high"]),
            signal.name,
        )

    limits_by_group = limits.select(
        F.col("group").alias(group_key_column), F.col("limits").alias(limits_column)
    )
    return (
        text_stats.join(
            limits_by_group, _group(group_columns) == F.col(group_key_column), "left"
        )
        .withColumn("outliers", F.array_compact(F.array(*map(flag_outlier, SIGNALS))))
        .withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))
        .drop(group_key_column, limits_column)
    )


def _group(columns: Sequence[str]) -> Column:
    return F.array(*(F.col(name).cast("string") for name in columns)).cast(
        "array<string>"
    )


def _compute_counts(texts: pa.Array) -> Columns:
    words = Words.split(texts, between_spaces)
    spellings = words.spellings
    is_symbol = np.isin(spellings.points, [ord(symbol) for symbol in SYMBOLS])
    lines_per_text = [
        [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
        for text in texts.to_pylist()
    ]
    return {
        "n_words": words.counts,
        "word_chars": words.total(spellings.lengths),
        "n_symbols": words.total(segment_sums(is_symbol, spellings.offsets)),
        "n_capitals": words.total(spellings.count(CAPITAL)),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    shingles = Shingles(words, REPEAT_WINDOW)
    text_shingle_ids, _ = numbered(shingles.texts << 32 | shingles.exact_ids())
    repeat_starts = shingles.first_words[
        np.bincount(text_shingle_ids)[text_shingle_ids] > 1
    ]
    is_repeated = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return segment_sums(is_repeated, words.offsets)
