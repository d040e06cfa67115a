"""Tests for language identification: Viterbi against brute force, mixed-language spans, and held-out accuracy."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from closebook.llm import queries
from closebook.llm.language import (
    viterbi_decode,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpus import (
    documents,
    collect_ordered,
    generate_text,
    with_clashing_columns,
)
from tests.support import bag, create_dataframe, values

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"en": 30, "de": 20, "ru": 10}
    rows = [
        (generate_text(seed, 100, language), language)
        for language, count in doc_counts.items()
        for seed in range(count)
    ]
    return fit_language_model(
        create_dataframe(
            spark,
            LABELLED_SCHEMA,
            [*rows, (None, "en"), ("text", None), ("text", "und")],
        )
    )


def test_viterbi_matches_brute_force():
    offsets = np.array([0, 3, 3, 10, 11, 17])
    scores = np.random.default_rng(0).normal(size=(3, offsets[-1]))
    states = viterbi_decode(scores, offsets, 0.7)
    for start, end in pairwise(offsets):
        path_scores = {
            path: scores[list(path), range(start, end)].sum()
            - 0.7 * np.count_nonzero(np.diff(path))
            for path in product(range(3), repeat=end - start)
        }
        assert tuple(states[start:end]) == max(path_scores, key=path_scores.get)


def test_creates_spans_for_foreign_sentences_but_not_loanwords(spark, model):
    english = generate_text("x", 30)
    german = generate_text("y", 8, "de")
    russian = generate_text("z", 1, "ru")
    texts = [
        f"{english}. {german}, {russian}",
        f"{english} {generate_text('loan', 1, 'de')} {english}",
    ]
    mixed_spans, loanword_spans = collect_ordered(
        identify_languages(documents(spark, texts), model), "spans"
    )
    segments = [(texts[0][start:end], lang) for start, end, lang in mixed_spans]
    assert segments == [(english, "en"), (german, "de"), (russian, "ru")]
    assert [tuple(span) for span in loanword_spans] == [(0, len(texts[1]), "en")]


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    long_text = f"{generate_text(1, 20_000)} {generate_text(2, 60_000, 'de')}"
    tied_text = f"{generate_text(3, 10, 'de')} {generate_text(4, 10)}"
    docs = documents(
        spark, [None, "", "12 😀", "\u0301", "漢字", long_text, tied_text, tied_text]
    )
    predictions_df = identify_languages(
        with_clashing_columns(docs, "SCORE", "spans", "_annotation"), model
    )
    assert collect_ordered(predictions_df, "lang_pred") == ["und"] * 4 + [
        "en",
        "de",
        "en",
        "en",
    ]
    assert collect_ordered(predictions_df, "score") == pytest.approx(
        [0] * 5 + [0.75, 0.5, 0.5]
    )


def test_filter_preserves_columns_and_sets_language(spark, model):
    even_mix = " ".join(
        generate_text(5, 10, language) for language in ("en", "de", "ru")
    )
    docs = documents(
        spark,
        [generate_text(6, 20), generate_text(7, 20, "de"), even_mix, None, "漢字"],
    )
    docs = with_clashing_columns(docs, "lang", "score", "_score")
    assert filter_by_language(docs, model).columns == docs.columns
    assert collect_ordered(filter_by_language(docs, model), "lang", "score") == [
        ("en", "theirs"),
        ("de", "theirs"),
    ]
    assert values(filter_by_language(docs, model, wanted=["de"]), "doc_id") == [1]


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = fit_language_model(create_dataframe(spark, LABELLED_SCHEMA, []))
    assert bag(
        identify_languages(documents(spark, ["words"]), untrained_model),
        "lang_pred",
        "score",
    ) == {("und", 0): 1}
    assert filter_by_language(documents(spark, []), untrained_model).count() == 0


def test_held_out_accuracy_meets_threshold(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    held_out_df = queries.language_id(spark, folder).filter("held_out")
    labelled_df = held_out_df.join(
        queries.read_table(spark, folder, "documents"), "doc_id"
    )
    assert values(labelled_df, "avg(int(lang_pred = lang))")[0] >= 0.98
