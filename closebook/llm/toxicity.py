"""Toxicity classification with multiple-instance learning: labels are per document, but the model scores sentences.

Each sentence is scored by a logistic model over its words, stems and bigrams. A document is toxic
unless every sentence is non-toxic (noisy-OR). Maximising the likelihood of the document labels
attributes each toxic label to the sentences that best explain it, which localises the toxic spans.

Three design choices let the model generalise from a few dozen toxic examples:

* Each word contributes only its top-ranked feature, so all forms of a stem share one weight.
* A feature that also occurs in clean documents counts only to the extent that it exceeds their baseline rate.
* Weights are regularised towards a common multiple of the features' log count ratios, so an insult
  that only ever co-occurs with another still gets its own weight.

Weights are non-negative, so padding cannot mask a word that never occurs in clean documents. A small leak term
per document absorbs labels that no sentence explains; without it, length alone would predict toxicity.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.arrays import (
    distinct_pairs,
    splitmix64,
    numbered,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_segment_offsets,
    segment_sums,
    sigmoid,
)
from closebook.llm.frames import sanitize_text
from closebook.llm.near_duplicates import near_duplicate_groups
from closebook.llm.tasks import (
    Columns,
    add_computed_columns,
    build_list_array,
    map_slices,
)
from closebook.llm.training import labelled_sample, within_bytes
from closebook.llm.words import Words, of_one_script

SENTENCE_ENDS = "\n.!?؟।。！？"
STEM_LENGTHS = range(3, 9)
MIN_ASSOCIATION = 10.83
"""Minimum G statistic for feature selection (significance at the 0.1% level)."""

CREDIBLE_ASSOCIATION = 25.0
"""G statistic at which one feature out of roughly 100,000 is equally likely to be real or spurious."""

MIN_BASELINE_SHARE = 0.002
"""A feature gets nearly full weight once the clean baseline explains only this fraction of its occurrences."""

DUPLICATE_RIDGE = 1.0
"""L2 penalty for features significant only due to duplicates: they need many unexplained documents to gain weight."""

_BLOCK_USES = 1 << 16
_RIDGE = 0.0002
_INITIAL_LOGIT = -8.0
_PREDICTION_SCHEMA = (
    "score double, offending array<struct<start: int, end: int, score: double>>"
)
_BAG_SCHEMA = "draw long, label int, n_words int, n_sentences int, sentences array<int>, features array<int>"


@dataclass(frozen=True)
class ToxicityModel:
    """Feature hashes, strongest association first, with their weights and baseline rates per word of clean text.

    ``bias`` is the logit of a sentence with no features, and ``leak`` is the logit of a document with no sentences.
    """

    features: np.ndarray
    weights: np.ndarray
    usual_rates: np.ndarray
    bias: float
    leak: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_documents: int = 20_000,
    max_bytes: int = 64 << 20,
    penalty: float = 0.03,
) -> ToxicityModel:
    """Train on at most ``max_documents`` labelled documents totalling at most ``max_bytes`` of text.

    Documents are sampled by a hash of the id (see ``labelled_sample`` for null, duplicate and
    conflicting labels). Spark selects all features significantly associated with toxic documents, and only their
    occurrences are collected, at most one per word. ``penalty`` regularises the weights towards the log count ratios.
    If the sample is empty or has no toxic examples, all scores are near zero.
    """
    labelled_df = labelled_sample(
        docs, labels, label_column, id_column, text_column, max_documents
    )
    with within_bytes(labelled_df, max_bytes) as sample:
        features, log_ratios, duplicate_only = _select_features(
            _flag_duplicates(sample)
        )
        bags = (
            map_slices(sample, partial(_build_feature_bags, features), _BAG_SCHEMA)
            .toArrow()
            .sort_by("draw")
        )
    return _maximise_likelihood(bags, features, log_ratios, duplicate_only, penalty)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_column: str = "text",
    sentence_threshold: float = 0.5,
) -> DataFrame:
    """Add or replace the ``score`` and ``offending`` columns, without a shuffle.

    ``score`` is the probability that the document is toxic, computed over all sentences without truncation.
    ``offending`` lists the sentences scoring at least ``sentence_threshold``, as spans from first to last letter
    (``start`` and ``end`` in code points, end exclusive). A null or empty text has no sentences and
    gets the leak probability. Duplicate rows get the same score.
    """
    return add_computed_columns(
        docs,
        sanitize_text(text_column),
        partial(_predict_toxicity, model, sentence_threshold),
        _PREDICTION_SCHEMA,
    )


class _Sentences:
    """Sentence segmentation and feature extraction for a batch of texts."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words.split(pc.utf8_lower(texts), of_one_script)
        boundaries = np.flatnonzero(
            np.isin(words.points, [ord(char) for char in SENTENCE_ENDS], kind="sort")
        )
        self.word_offsets = np.unique(
            np.append(0, np.searchsorted(words.starts, boundaries))
        )
        self.offsets = np.searchsorted(self.word_offsets, words.offsets)

    @cached_property
    def texts(self) -> np.ndarray:
        """The text index of each sentence."""
        return offsets_to_segment_ids(self.offsets)

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return text indices and feature hashes, listing each feature at least once per text that contains it."""
        words = self.words
        vocab_ids, form_hashes = self._forms()
        form_counts = np.bincount(vocab_ids, minlength=len(words.spellings.lengths))
        text_ids, used_ids = distinct_pairs(words.texts, words.ids)
        unigram_hashes = form_hashes[np.argsort(vocab_ids, kind="stable")][
            concat_ranges(
                lengths_to_offsets(form_counts)[used_ids], form_counts[used_ids]
            )
        ]
        bigram_starts, bigram_hashes = self._pairs()
        return np.append(
            np.repeat(text_ids, form_counts[used_ids]), words.texts[bigram_starts]
        ), np.append(unigram_hashes, bigram_hashes)

    def uses(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and lowest feature index of each word matching ``features``, in text order.

        A word repeated within a sentence counts once.
        """

        def lookup_feature_ids(hashes: np.ndarray) -> np.ndarray:
            return (
                pc.index_in(pa.array(hashes), pa.array(features))
                .fill_null(len(features))
                .to_numpy()
            )

        vocab_ids, form_hashes = self._forms()
        vocab_feature_ids = np.full(
            len(self.words.spellings.lengths), len(features), np.int32
        )
        np.minimum.at(vocab_feature_ids, vocab_ids, lookup_feature_ids(form_hashes))
        word_feature_ids = vocab_feature_ids[self.words.ids]
        bigram_starts, bigram_hashes = self._pairs()
        word_feature_ids[bigram_starts] = np.minimum(
            word_feature_ids[bigram_starts], lookup_feature_ids(bigram_hashes)
        )
        matches = np.flatnonzero(word_feature_ids < len(features))
        match_keys, _ = numbered(
            self.words.ids[matches] << 32 | word_feature_ids[matches]
        )
        _, first_indices = np.unique(
            self._of_word[matches] << 32 | match_keys, return_index=True
        )
        matches = matches[np.sort(first_indices)]
        return self._of_word[matches], word_feature_ids[matches]

    @cached_property
    def _of_word(self) -> np.ndarray:
        return offsets_to_segment_ids(self.word_offsets)

    def _forms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary id and hash of each distinct word and each of its stems."""
        vocab = self.words.spellings
        full_words = np.arange(len(vocab.lengths)), vocab.hashes
        vocab_ids, hashes = zip(
            full_words, *map(vocab.prefix_hashes, STEM_LENGTHS), strict=True
        )
        return np.concatenate(vocab_ids), np.concatenate(hashes)

    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each bigram within a sentence."""
        word_hashes = self.words.spellings.hashes[self.words.ids]
        bigram_starts = np.flatnonzero(np.diff(self._of_word) == 0)
        return (
            bigram_starts,
            splitmix64(word_hashes[bigram_starts]) + word_hashes[bigram_starts + 1],
        )


def _compute_occurrence_weights(
    text_ids: np.ndarray,
    feature_ids: np.ndarray,
    n_words: np.ndarray,
    baseline_rates: np.ndarray,
) -> np.ndarray:
    """Weight each occurrence from 0 (the feature is as frequent in clean text) to 1 (it never occurs in clean text)."""
    group_ids, _ = numbered(text_ids << 32 | feature_ids)
    baseline_share = (
        baseline_rates[feature_ids]
        * n_words[text_ids]
        / np.bincount(group_ids)[group_ids]
    )
    return np.maximum(
        np.log(baseline_share + MIN_BASELINE_SHARE) / np.log(MIN_BASELINE_SHARE), 0
    )


def _predict_toxicity(
    model: ToxicityModel, sentence_threshold: float, texts: pa.Array
) -> Columns:
    sentences = _Sentences(texts)
    sentence_ids, feature_ids = sentences.uses(model.features)
    occurrence_weights = _compute_occurrence_weights(
        sentences.texts[sentence_ids],
        feature_ids,
        sentences.words.counts,
        model.usual_rates,
    )
    logits = model.bias + np.bincount(
        sentence_ids,
        model.weights[feature_ids] * occurrence_weights,
        sentences.offsets[-1],
    )
    hazards = np.logaddexp(0, model.leak) + segment_sums(
        np.logaddexp(0, logits), sentences.offsets
    )

    words = sentences.words
    probabilities = sigmoid(logits)
    flagged_ids = np.flatnonzero(probabilities >= sentence_threshold)
    text_starts = words.text_starts[sentences.texts[flagged_ids]]
    toxic_spans = {
        "start": words.starts[sentences.word_offsets[flagged_ids]] - text_starts,
        "end": words.ends[sentences.word_offsets[flagged_ids + 1] - 1] - text_starts,
        "score": probabilities[flagged_ids],
    }
    return {
        "score": -np.expm1(-hazards),
        "offending": build_list_array(
            np.searchsorted(flagged_ids, sentences.offsets), toxic_spans
        ),
    }


def _flag_duplicates(sample: DataFrame) -> DataFrame:
    """Add ``is_copy``, true for all but the first row in each group of exact or near duplicates with the same label."""
    groups_df = near_duplicate_groups(sample, id_column="draw").selectExpr(
        "document.id AS draw", "component_id"
    )
    canonical_df = (
        sample.join(groups_df, "draw")
        .groupBy("component_id", "label")
        .agg(F.min("draw").alias("first"))
    )
    joined_df = sample.join(
        F.broadcast(canonical_df.select("first")),
        F.col("draw") == F.col("first"),
        "left",
    )
    return joined_df.select(*sample.columns, F.isnull("first").alias("is_copy"))


def _select_features(sample: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select all features that are significantly more frequent in toxic documents, before or after deduplication.

    Return the feature hashes, strongest first, their log count ratios, discounted by the probability that the
    association is spurious, and a mask of the features that are significant only with duplicates included.
    The ranking and ratios use deduplicated counts: each word contributes only its top-ranked feature, so benign
    stems from a heavily duplicated text would otherwise mask insults with the same prefix.
    """
    label_counts = (
        sample.groupBy("label")
        .agg(F.count("*"), F.count_if(~F.col("is_copy")))
        .collect()
    )
    if len(label_counts) < 2:
        return np.zeros(0, np.uint64), np.zeros(0), np.zeros(0, bool)

    (_, clean_rows, total_clean), (_, toxic_rows, total_toxic) = sorted(label_counts)
    toxic = F.col("toxic")
    clean = F.col("clean")
    count_columns = ("toxic", "clean", "toxic_rows", "clean_rows")
    g_with_duplicates = _g_statistic(
        F.col("toxic_rows"), F.col("clean_rows"), toxic_rows, clean_rows
    )
    significant_df = (
        map_slices(
            sample,
            _count_document_frequencies,
            ", ".join(f"{name} long" for name in ("feature", *count_columns)),
        )
        .groupBy("feature")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .withColumn("association", _g_statistic(toxic, clean, total_toxic, total_clean))
        .filter(F.greatest("association", g_with_duplicates) >= MIN_ASSOCIATION)
    )
    log_ratio = F.log((toxic + 1) / (total_toxic + 2)) - F.log(
        (clean + 1) / (total_clean + 2)
    )
    selected = significant_df.select(
        "feature", "association", log_ratio.alias("ratio")
    ).toArrow()
    ranked = selected.sort_by([("association", "descending"), ("feature", "ascending")])
    features, associations, log_ratios = (
        column.to_numpy() for column in ranked.columns
    )
    credibility = sigmoid((associations - CREDIBLE_ASSOCIATION) / 2)
    return (
        features.view(np.uint64),
        log_ratios * credibility,
        associations < MIN_ASSOCIATION,
    )


def _g_statistic(
    toxic: Column, clean: Column, total_toxic: int, total_clean: int
) -> Column:
    """Compute a feature's G statistic from its document counts; zero unless its rate is higher in toxic documents."""

    def log_likelihood(toxic: Column, clean: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / (toxic + clean))).otherwise(0)
            for count in (toxic, clean)
        )

    alternative_ll = log_likelihood(toxic, clean) + log_likelihood(
        total_toxic - toxic, total_clean - clean
    )
    null_ll = log_likelihood(F.lit(total_toxic), F.lit(total_clean))
    return F.when(
        toxic * total_clean > clean * total_toxic, 2 * (alternative_ll - null_ll)
    ).otherwise(0)


def _count_document_frequencies(sample: pa.RecordBatch) -> Columns:
    """Count the documents containing each feature, by label. Only the ``_rows`` columns include duplicates."""
    text_ids, hashes = _Sentences(sample["text"]).occurrences()
    hash_ids, features = numbered(hashes)
    text_ids, feature_ids = distinct_pairs(text_ids, hash_ids)
    bin_ids = 2 * feature_ids + sample["label"].to_numpy()[text_ids]
    is_duplicate = sample["is_copy"].to_numpy(zero_copy_only=False)
    deduped_counts, row_counts = (
        np.bincount(ids, minlength=2 * len(features))
        for ids in (bin_ids[~is_duplicate[text_ids]], bin_ids)
    )
    counts = {
        "toxic": deduped_counts[1::2],
        "clean": deduped_counts[::2],
        "toxic_rows": row_counts[1::2],
        "clean_rows": row_counts[::2],
    }
    return {"feature": features.view(np.int64), **counts}


def _build_feature_bags(features: np.ndarray, sample: pa.RecordBatch) -> Columns:
    sentences = _Sentences(sample["text"])
    sentence_ids, feature_ids = sentences.uses(features)
    text_offsets = np.searchsorted(sentence_ids, sentences.offsets)
    return {
        "draw": sample["draw"],
        "label": sample["label"],
        "n_words": sentences.words.counts,
        "n_sentences": np.diff(sentences.offsets),
        "sentences": build_list_array(text_offsets, sentence_ids),
        "features": build_list_array(text_offsets, feature_ids),
    }


def _compute_feature_votes(
    text_ids: np.ndarray, feature_ids: np.ndarray, n_features: int
) -> np.ndarray:
    """Split one vote per text evenly across its distinct features, capping each feature's total at one.

    This downweights passages quoted by many toxic texts: all their words look significant, but each gets a small share.
    """
    text_ids, feature_ids = distinct_pairs(text_ids, feature_ids)
    return np.minimum(
        np.bincount(feature_ids, 1 / np.bincount(text_ids)[text_ids], n_features), 1
    )


def _maximise_likelihood(
    bags: pa.Table,
    features: np.ndarray,
    log_ratios: np.ndarray,
    duplicate_only: np.ndarray,
    penalty: float,
    n_steps: int = 300,
    learning_rate: float = 0.4,
) -> ToxicityModel:
    """Fit weights, bias and leak with projected Adam, regularising weights towards a multiple of ``log_ratios``.

    A document's hazard is the negative log probability that it is clean, which is a sum over its sentences.
    Sentences with no features share the same logit, so only their count is needed.
    """
    n_features = len(features)
    is_toxic = bags["label"].to_numpy() == 1
    n_words = bags["n_words"].to_numpy()
    feature_ids = pc.list_flatten(bags["features"]).to_numpy()
    bag_ids = offsets_to_segment_ids(
        lengths_to_offsets(pc.list_value_length(bags["features"]).to_numpy())
    )
    baseline_rates = np.bincount(
        feature_ids[~is_toxic[bag_ids]], minlength=n_features
    ) / max(n_words[~is_toxic].sum(), 1)
    # Process blocks of whole documents: encoding all occurrences at once takes many times their size in memory.
    split_indices = np.searchsorted(bag_ids, bag_ids[_BLOCK_USES::_BLOCK_USES])
    blocks = zip(
        np.split(bag_ids, split_indices),
        np.split(feature_ids, split_indices),
        strict=True,
    )
    occurrence_weights = np.concatenate(
        [
            _compute_occurrence_weights(*block, n_words, baseline_rates)
            for block in blocks
        ]
    )
    vote_mask = is_toxic[bag_ids] & ~duplicate_only[feature_ids]
    prior = log_ratios * _compute_feature_votes(
        bag_ids[vote_mask], feature_ids[vote_mask], n_features
    )
    prior /= np.linalg.norm(prior) or 1
    ridge = np.where(duplicate_only, DUPLICATE_RIDGE, _RIDGE)

    sentence_offsets = find_segment_offsets(
        bag_ids, pc.list_flatten(bags["sentences"]).to_numpy()
    )
    bag_ids, occurrence_counts = bag_ids[sentence_offsets[:-1]], np.diff(
        sentence_offsets
    )
    n_featureless = bags["n_sentences"].to_numpy() - np.bincount(
        bag_ids, minlength=len(bags)
    )

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights, (bias, leak) = parameters[:n_features], parameters[n_features:]
        logits = bias + segment_sums(
            weights[feature_ids] * occurrence_weights, sentence_offsets
        )
        hazards = np.bincount(
            bag_ids, np.logaddexp(0, logits), len(bags)
        ) + n_featureless * np.logaddexp(0, bias)
        hazards += np.logaddexp(0, leak)
        hazard_grad = np.where(is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1)
        logit_grad = hazard_grad[bag_ids] * sigmoid(logits)
        weight_grad = np.bincount(
            feature_ids,
            np.repeat(logit_grad, occurrence_counts) * occurrence_weights,
            n_features,
        )
        penalty_grad = penalty * (weights - prior * (weights @ prior)) + ridge * weights
        bias_grad = logit_grad.sum() + hazard_grad @ n_featureless * sigmoid(bias)
        return np.append(
            weight_grad + penalty_grad, [bias_grad, hazard_grad.sum() * sigmoid(leak)]
        )

    parameters = np.append(np.zeros(n_features), [_INITIAL_LOGIT, _INITIAL_LOGIT / 2])
    first_moment, second_moment = np.zeros((2, n_features + 2))
    for step in range(1, n_steps + 1):
        grad = compute_gradient(parameters)
        first_moment = 0.8 * first_moment + 0.2 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-3)
        )
        parameters -= learning_rate * (1 - step / n_steps) * direction
        parameters[:n_features] = np.maximum(parameters[:n_features], 0)
    return ToxicityModel(
        features,
        parameters[:n_features],
        baseline_rates,
        *parameters[n_features:].tolist(),
    )
