"""Tests for the quality and toxicity classifiers: solvers, sampling and held-out accuracy."""

from __future__ import annotations

import numpy as np
import pytest

from closebook.llm import queries
from closebook.llm.arrays import sigmoid
from closebook.llm.quality_classifier import (
    dual_coordinate_descent,
    fit_quality_model,
    log_count_ratios,
    score_quality,
)
from closebook.llm.toxicity import fit_toxicity_model, score_toxicity
from closebook.llm.training import Calibration, labelled_sample, within_bytes
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered,
    generate_text,
    with_clashing_columns,
)
from tests.support import bag, create_dataframe

LABELS_SCHEMA = "doc_id long, label int"
MODELS = [(fit_quality_model, score_quality), (fit_toxicity_model, score_toxicity)]


def test_log_count_ratios_apply_smoothing_and_ignore_unseen_features():
    ratios = log_count_ratios(
        [np.array([0, 1]), np.array([0]), np.array([1])],
        np.array([True, True, False]),
        3,
    )
    assert ratios == pytest.approx(np.log([(3 / 5) / (1 / 3), (2 / 5) / (2 / 3), 1]))


def test_coordinate_descent_reaches_grid_search_minimum_of_hinge_objective():
    rng = np.random.default_rng(0)
    labels = np.repeat([1, -1], 20)
    points = (labels + 0.5 + rng.normal(size=40)).astype(np.float32)

    def objective(weight, bias):
        return (weight**2 + bias**2) / 2 + np.maximum(
            1 - labels * (weight * points + bias), 0
        ).sum()

    vectors = [(np.array([0]), point[None]) for point in points]
    (weight,), bias = dual_coordinate_descent(
        vectors, labels, 1, 1.0, tolerance=1e-5, max_passes=5000
    )
    grid = np.linspace(-2, 2, 161)
    assert (
        objective(weight, bias)
        <= min(objective(a, b) for a in grid for b in grid) + 1e-3
    )


def test_calibration_recovers_true_sigmoid_parameters():
    rng = np.random.default_rng(1)
    margins = rng.normal(size=20_000)
    calibration = Calibration.fit(
        margins, rng.random(len(margins)) < sigmoid(2 * margins - 1)
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx((2, -1), abs=0.1)


def test_sample_excludes_invalid_labels(spark):
    docs = create_dataframe(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (5, "e"), (None, "f")],
    )
    labels_df = create_dataframe(
        spark,
        LABELS_SCHEMA,
        [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (5, 7), (6, 1), (None, 1)],
    )
    sample_df = labelled_sample(
        with_clashing_columns(docs, "label", "draw", "id"),
        labels_df,
        "label",
        "doc_id",
        "text",
        10,
    )
    assert bag(sample_df, "text", "label") == {("a", 1): 1, ("", 0): 1}


def test_sample_respects_size_limits_and_is_independent_of_partitioning(spark):
    docs = spark.range(5000).selectExpr(
        "id AS doc_id", "lpad(string(id), 10, '0') AS text", "int(id % 2) AS label"
    )
    samples = [
        labelled_sample(df, df, "label", "doc_id", "text", 50)
        for df in (docs, docs.repartition(3))
    ]
    assert bag(samples[0]) == bag(samples[1]) and samples[0].count() == 50
    with within_bytes(samples[0], 205) as limited_df:
        assert limited_df.count() == 20


def test_locates_toxic_sentence_from_document_level_labels(spark):
    # "grumbo" is a synthetic insult.
    def make_document(seed, num_sentences, insult=None):
        sentences = [generate_text((seed, i), 8) for i in range(num_sentences)]
        return ". ".join(
            [*sentences[:-1], *([insult] if insult else []), sentences[-1]]
        )

    insults = {
        seed: f"{generate_text(seed, 2)} grumbo{generate_text(-seed, 2)}"
        for seed in range(0, 200, 4)
    }
    texts = [make_document(seed, 6, insults.get(seed)) for seed in range(200)]
    labels_df = create_dataframe(
        spark, LABELS_SCHEMA, [(seed, int(seed in insults)) for seed in range(200)]
    )
    model = fit_toxicity_model(documents(spark, texts), labels_df, label_column="label")

    test_texts = [
        make_document("long", 20_000, "Émile is a GRUMBOID"),
        make_document("clean", 20_000),
        None,
    ]
    (toxic_score, (span,)), *clean_results = collect_ordered(
        score_toxicity(documents(spark, test_texts), model), "score", "offending"
    )
    assert (
        toxic_score > 0.9
        and test_texts[0][span.start : span.end] == "Émile is a GRUMBOID"
    )
    assert all(score < 0.3 and not toxic_spans for score, toxic_spans in clean_results)


def test_stem_shared_with_clean_texts_is_toxic_only_at_high_density(spark):
    # The synthetic stem "grumbo" is an insult when repeated, and otherwise a rare harmless word.
    def make_document(seed, num_sentences, num_occurrences):
        clean_sentences = [generate_text((seed, i), 8) for i in range(num_sentences)]
        return ". ".join(
            [
                *clean_sentences,
                *(
                    f"grumbo{generate_text((seed, 'use', i), 4)}"
                    for i in range(num_occurrences)
                ),
            ]
        )

    toxic_texts = [make_document(seed, 40, 8) for seed in range(40)]
    clean_texts = [
        make_document(seed, 47, int(seed % 5 == 0)) for seed in range(40, 200)
    ]
    labels_df = create_dataframe(
        spark, LABELS_SCHEMA, [(seed, int(seed < 40)) for seed in range(200)]
    )
    model = fit_toxicity_model(
        documents(spark, toxic_texts + clean_texts), labels_df, label_column="label"
    )

    test_df = documents(
        spark, [make_document("dense", 20, 8), make_document("sparse", 2000, 8)]
    )
    dense_score, sparse_score = collect_ordered(score_toxicity(test_df, model), "score")
    assert dense_score > 0.9 and sparse_score < 0.3


@pytest.mark.parametrize("added_words", [0, 5], ids=["exact", "near"])
def test_duplicates_of_long_toxic_text_do_not_mask_other_insults(spark, added_words):
    # "grumbo" and "zarkle" are synthetic insults; "gruel" is a harmless word with a similar stem.
    def make_document(seed, num_sentences, word):
        return ". ".join(
            [
                *(generate_text((seed, i), 8) for i in range(num_sentences)),
                f"{word} {generate_text(seed, 3)}",
            ]
        )

    toxic_texts = [make_document(seed, 6, "grumbo") for seed in range(40)]
    duplicates = [
        f"{make_document('copied', 400, 'gruel. zarkle')} {generate_text(seed, added_words)}"
        for seed in range(300)
    ]
    clean_texts = [
        make_document(seed, 6, "gruel" if seed % 4 == 0 else "")
        for seed in range(40, 200)
    ]
    labels_df = create_dataframe(
        spark,
        LABELS_SCHEMA,
        list(enumerate([1] * len(toxic_texts + duplicates) + [0] * len(clean_texts))),
    )
    model = fit_toxicity_model(
        documents(spark, toxic_texts + duplicates + clean_texts),
        labels_df,
        label_column="label",
    )

    test_df = documents(
        spark,
        [
            make_document("rude", 6, "grumbo"),
            duplicates[0],
            make_document("polite", 6, "gruel"),
        ],
    )
    toxic_score, duplicate_score, clean_score = collect_ordered(
        score_toxicity(test_df, model), "score"
    )
    assert toxic_score > 0.9 and duplicate_score > 0.9 and clean_score < 0.3
    assert len(model.features) > 5000


@pytest.mark.parametrize(
    "labelled",
    [[], [1, 1], [0, 1, 0, 1, 0, 1, 0, 1]],
    ids=["none", "one class", "both"],
)
@pytest.mark.parametrize(("fit", "score"), MODELS, ids=["quality", "toxicity"])
def test_edge_case_rows_and_few_labels_yield_valid_probabilities(
    spark, fit, score, labelled
):
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_TEXTS, generate_text(0, 200_000)]),
        "score",
        "offending",
    )
    model = fit(
        docs,
        create_dataframe(spark, LABELS_SCHEMA, list(enumerate(labelled))),
        label_column="label",
    )
    scores = collect_ordered(score(docs, model), "score")
    assert (
        all(0 <= probability <= 1 for probability in scores)
        and scores[0] == scores[1]
        and scores[6] == scores[7]
    )
    assert score(docs.limit(0), model).count() == 0


@pytest.mark.parametrize(
    ("query", "label", "recall"),
    [
        (queries.quality_scores, "quality", 0.98),
        (queries.toxicity_scores, "toxic", 0.8),
    ],
)
def test_held_out_recall_and_false_positives_meet_thresholds(
    spark, data_dir, query, label, recall
):
    sf_dir = str(data_dir / "sf0.1")
    predictions_df = (
        query(spark, sf_dir)
        .filter("held_out")
        .join(queries.read_table(spark, sf_dir, "labels"), "doc_id")
    )
    counts = bag(predictions_df, label, "predicted")
    assert (
        counts[1, 1] >= recall * (counts[1, 1] + counts[1, 0])
        and counts[0, 1] <= 0.05 * counts[0, 0]
    ), counts
