"""A text quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, ACL 2012).

Each text is represented as a set of hashed word n-grams and word shape n-grams; the shapes generalize to
out-of-vocabulary words. Each binary feature is scaled by its log-count ratio between the two classes. A linear
model with hinge loss is fitted to those vectors by dual coordinate descent (Hsieh et al., ICML 2008).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from closebook.llm.arrays import distinct_pairs, splitmix64, top_bits
from closebook.llm.frames import sanitize_text
from closebook.llm.tasks import Columns, add_computed_columns, map_slices
from closebook.llm.training import Calibration, labelled_sample, within_bytes
from closebook.llm.words import KIND_OF, SIGN, Shingles, Words, between_spaces

WORD_GRAMS, WORD_BITS = (1, 2), 19
SHAPE_GRAMS, SHAPE_BITS = (1, 2, 3), 16
NUM_FEATURES = (1 << WORD_BITS) + (1 << SHAPE_BITS)
NUM_FOLDS = 3


@dataclass(frozen=True)
class LinearClassifier:
    """A linear SVM with a log-count ratio and a weight for each feature."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, feature_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return the signed margin of each feature set. Positive values favor label 1."""
        return (
            np.array(
                [
                    self.weights[indices] @ _normalize_ratios(indices, self.ratios)
                    for indices in feature_sets
                ],
                float,
            )
            + self.bias
        )


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier and the calibration that maps its margins to probabilities. Its size is fixed at 4 MB."""

    separator: LinearClassifier
    calibration: Calibration


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_documents: int = 10_000,
    max_bytes: int = 24 << 20,
    cost: float = 1.0,
) -> QualityModel:
    """Train on at most ``max_documents`` labelled documents with at most ``max_bytes`` of text in total.

    Documents are sampled by a hash of the id (see ``labelled_sample`` for null, duplicate and
    conflicting labels). Probabilities are calibrated on cross-validated margins. With a single class or
    no labels, every text gets the smoothed prior of label 1.
    """
    labelled_docs = labelled_sample(
        docs, labels, label_column, id_column, text_column, max_documents
    )
    with within_bytes(labelled_docs, max_bytes) as sample:
        examples = map_slices(
            sample, _examples, "draw long, label int, features array<int>"
        ).toArrow()
    order = np.argsort(examples["draw"].to_numpy())
    feature_sets = [examples["features"][row].values.to_numpy() for row in order]
    is_good = examples["label"].to_numpy()[order] == 1

    folds = np.argsort(np.argsort(is_good, kind="stable")) % NUM_FOLDS
    out_of_fold_margins = np.zeros(len(feature_sets))
    for fold in range(NUM_FOLDS):
        train_rows, validation_rows = np.flatnonzero(folds != fold), np.flatnonzero(
            folds == fold
        )
        classifier = _fit_linear_classifier(
            [feature_sets[row] for row in train_rows], is_good[train_rows], cost
        )
        out_of_fold_margins[validation_rows] = classifier.margins(
            [feature_sets[row] for row in validation_rows]
        )
    return QualityModel(
        _fit_linear_classifier(feature_sets, is_good, cost),
        Calibration.fit(out_of_fold_margins, is_good),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` column with the probability of label 1. Requires no shuffle.

    The score depends only on the full text, so duplicate rows get the same score. Null and empty
    texts have no features and are scored from the model's bias alone.
    """

    def compute_scores(texts: pa.Array) -> Columns:
        return {
            "score": model.calibration(
                model.separator.margins(_extract_features(texts))
            )
        }

    return add_computed_columns(
        docs, sanitize_text(text_column), compute_scores, "score double"
    )


def log_count_ratios(
    feature_sets: Sequence[np.ndarray], is_good: np.ndarray, num_features: int
) -> np.ndarray:
    """Return each feature's smoothed log-count ratio of the good class to the bad class, or zero if unseen."""
    counts = np.zeros((2, num_features))
    for features, label in zip(feature_sets, is_good, strict=True):
        counts[int(label), features] += 1
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + 1
    bad_freqs, good_freqs = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(num_features, np.float32)
    ratios[seen] = np.log(good_freqs / bad_freqs)
    return ratios


def dual_coordinate_descent(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    num_features: int,
    cost: float,
    tolerance: float = 0.1,
    max_passes: int = 50,
) -> tuple[np.ndarray, float]:
    """Minimize half the squared L2 norm of the weights and bias plus ``cost`` times the total hinge loss.

    ``vectors`` are sparse (feature indices, values) pairs. Each step solves exactly for one example's
    dual variable. Iteration stops once no projected gradient exceeds ``tolerance``.
    """
    weights = np.zeros(num_features, np.float32)
    bias = 0.0
    alphas = [0.0] * len(vectors)
    hessian_diagonal = [float(values @ values) + 1 for _, values in vectors]
    rng = np.random.default_rng(0)
    for _ in range(max_passes):
        max_gradient = 0.0
        for row in rng.permutation(len(vectors)).tolist():
            (features, values), sign = vectors[row], float(signs[row])
            gradient = sign * (float(weights.take(features) @ values) + bias) - 1
            new_alpha = min(
                max(alphas[row] - gradient / hessian_diagonal[row], 0.0), cost
            )
            if new_alpha != alphas[row]:
                step = (new_alpha - alphas[row]) * sign
                weights[features] += step * values
                bias += step
                alphas[row], max_gradient = new_alpha, max(max_gradient, abs(gradient))
        if max_gradient < tolerance:
            break
    return weights, bias


def _fit_linear_classifier(
    feature_sets: Sequence[np.ndarray], is_good: np.ndarray, cost: float
) -> LinearClassifier:
    ratios = log_count_ratios(feature_sets, is_good, NUM_FEATURES)
    vectors = [
        (features, _normalize_ratios(features, ratios)) for features in feature_sets
    ]
    return LinearClassifier(
        ratios,
        *dual_coordinate_descent(vectors, np.where(is_good, 1, -1), NUM_FEATURES, cost),
    )


def _normalize_ratios(features: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Return the L2-normalized ratios for sorted feature indices.

    Word and shape features are normalized separately so that word features do not dominate in long texts.
    """
    values = ratios.take(features)
    shape_start = features.searchsorted(1 << WORD_BITS)
    for block in (values[:shape_start], values[shape_start:]):
        block /= np.sqrt(block @ block) or 1
    return values


def _examples(sample: pa.RecordBatch) -> Columns:
    return {
        "draw": sample["draw"],
        "label": sample["label"],
        "features": _extract_features(sample["text"]),
    }


def _extract_features(texts: pa.Array) -> list[np.ndarray]:
    """Return the sorted, distinct feature indices of each text."""
    words = Words.split(texts, between_spaces)
    word_hashes = words.spellings.hashes[words.ids]
    shape_hashes = _hash_word_shapes(words)
    rows, features = [], []
    for ngram_size in sorted({*WORD_GRAMS, *SHAPE_GRAMS}):
        ngrams = Shingles(words, ngram_size)
        if ngram_size in WORD_GRAMS:
            rows.append(ngrams.texts)
            features.append(top_bits(ngrams.hashes(word_hashes), WORD_BITS))
        if ngram_size in SHAPE_GRAMS:
            rows.append(ngrams.texts)
            features.append(
                top_bits(ngrams.hashes(shape_hashes), SHAPE_BITS) + (1 << WORD_BITS)
            )
    row_indices, feature_indices = distinct_pairs(
        np.concatenate(rows), np.concatenate(features)
    )
    return np.split(
        feature_indices.astype(np.int32),
        np.searchsorted(row_indices, np.arange(1, len(texts))),
    )


def _hash_word_shapes(words: Words) -> np.ndarray:
    """Hash the shape of each word.

    A shape encodes the class of the first character, the character classes present, any trailing
    punctuation or symbol, and whether the word repeats the previous one.
    """
    spellings = words.spellings
    char_classes = KIND_OF.take(spellings.points).astype(np.int64)
    first = spellings.offsets[:-1]
    last = spellings.offsets[1:] - 1
    trailing_symbol = np.where(
        char_classes[last] == SIGN, spellings.points[last], 0
    ).astype(np.int64)
    shapes = (
        trailing_symbol << 8
        | char_classes[first] << 4
        | np.bitwise_or.reduceat(char_classes, first)
    )
    repeats_previous = np.zeros(len(words.ids), bool)
    repeats_previous[1:] = (np.diff(words.ids) == 0) & (np.diff(words.texts) == 0)
    return splitmix64(shapes[words.ids] << 1 | repeats_previous)
