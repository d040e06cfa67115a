"""Tests for text statistics against a pure-Python reference, and for per-group adaptive limits."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from closebook.llm import queries
from closebook.llm.quality_rules import (
    compute_adaptive_limits,
    apply_quality_limits,
    compute_text_stats,
    merge_sketches,
    sketch_quantiles,
    sketch_signals,
)
from closebook.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered,
    generate_text,
    with_clashing_columns,
)
from tests.support import bag, create_dataframe, values

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
GROUPED_SCHEMA = "doc_id long, text string, lang string, source string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_text_with_symbols(seed):
    return generate_text(seed, 60).replace(" ", "$ ")


@pytest.fixture(scope="module")
def measured(spark):
    rows = [
        (generate_text_with_symbols(0), "en", source)
        for source in ("news", "forum", "tiny", None)
    ] + [(None, None, None)]
    rows += [(generate_text(seed, 60), "en", "news") for seed in range(300)]
    rows += [(generate_text_with_symbols(seed), "en", "forum") for seed in range(60)]
    docs = create_dataframe(
        spark, GROUPED_SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )
    clashing_columns = ("n_words", "kept", "group", "_group", "limits", "value")
    return materialize(
        compute_text_stats(with_clashing_columns(docs, *clashing_columns))
    )


def test_text_stats_match_reference(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(
            rng.choices(["a ", "a ", "a ", "B#\n", "\n", "\r"], k=rng.randrange(80))
        )
        for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        f"{generate_text(1, 9)} {generate_text(2, 300_000)} {generate_text(1, 9)}",
    ]
    assert collect_ordered(
        compute_text_stats(documents(spark, texts)), *COUNT_COLUMNS
    ) == [compute_reference_counts(text or "") for text in texts]


def test_sketches_merge_exactly_and_stay_within_error_bound(measured):
    full_sketch = sketch_signals(measured, group_columns=[])
    partial_sketches = (
        sketch_signals(measured.filter(f"doc_id % 2 = {parity}"), group_columns=[])
        for parity in (0, 1)
    )
    assert bag(merge_sketches(*partial_sketches).drop("group")) == bag(
        full_sketch.drop("group")
    )
    mean_word_lengths = values(measured.filter("n_words > 0"), "word_chars / n_words")
    (estimated_p90,) = values(
        sketch_quantiles(full_sketch, high=0.9).filter("signal = 'word_length'"), "high"
    )
    assert estimated_p90 == pytest.approx(
        np.quantile(mean_word_lengths, 0.9, method="inverted_cdf"), rel=0.01
    )


def test_limits_are_per_source_with_language_fallback_for_small_sources(measured):
    results = collect_ordered(
        apply_quality_limits(
            measured, compute_adaptive_limits(sketch_signals(measured))
        ),
        "kept",
        "outliers",
    )
    symbol_outlier = (False, ["symbol_share"])
    assert (
        results
        == [symbol_outlier, (True, []), symbol_outlier, symbol_outlier, (False, [])]
        + [(True, [])] * 360
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = compute_text_stats(create_dataframe(spark, GROUPED_SCHEMA, []))
    assert (
        apply_quality_limits(
            empty_df, compute_adaptive_limits(sketch_signals(empty_df))
        ).count()
        == 0
    )


def test_rejects_low_quality_and_keeps_clean_documents(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    labelled_df = queries.quality_rules(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    counts = bag(labelled_df.filter("n_words >= 20"), "quality", "kept")
    assert (
        counts[1, False] <= 0.02 * counts[1, True]
        and counts[0, True] <= 0.05 * counts[0, False]
    )
