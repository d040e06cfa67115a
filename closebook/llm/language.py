"""Language identification with span-level labels for mixed-language text.

A word's script rules out the languages that do not use it. Naive Bayes over its character n-grams
scores the rest. Viterbi decoding then finds the best sequence of languages with a penalty for each
switch, so a loanword takes the language of its sentence while a foreign sentence gets its own span.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_segment_offsets,
    segment_sums,
    top_bits,
)
from closebook.llm.frames import unique_column_name, sanitize_text
from closebook.llm.tasks import (
    Columns,
    add_computed_columns,
    limit_arrow_batch_size,
    build_list_array,
    slice_batches,
)
from closebook.llm.words import (
    LETTER,
    SCRIPT_COUNT,
    SCRIPT_OF,
    Vocabulary,
    Words,
    of_one_script,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
"""A model takes a megabyte per language; this bounds what is collected and sent to the executors."""

MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
BACKGROUND_SHARE = 0.02
"""Weight of the mean over all languages when smoothing each language's n-gram frequencies."""

MIN_SCRIPT_SHARE = 0.01
MAX_WORD_EVIDENCE = 6.0
"""Maximum penalty, in nats, that a single word can give a language relative to the best-scoring one."""

EXCLUDED_SCORE = -1e4
LATTICE_BYTES = 1 << 23
"""Size budget per slice: bytes of text multiplied by the number of languages."""

_NO_NGRAM = 0
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Languages, most frequent first. The arrays have a row per language and a column per n-gram bucket or script."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    written_in: np.ndarray

    def word_scores(self, vocabulary: Vocabulary) -> np.ndarray:
        """Return one row of word scores per language, plus a final row for scripts that no language uses."""
        offsets, ngrams = _hash_ngrams(vocabulary)
        position_scores = sum(
            self.log_probabilities.take(buckets, axis=1) for buckets in ngrams
        )
        scores = segment_sums(position_scores, offsets) / MAX_NGRAM_LENGTH
        allowed = self.written_in.take(_get_word_scripts(vocabulary), axis=1)
        max_scores = np.where(allowed, scores, -np.inf).max(axis=0, initial=-np.inf)
        relative_scores = np.where(
            allowed, np.maximum(scores - max_scores, -MAX_WORD_EVIDENCE), EXCLUDED_SCORE
        )
        return np.vstack(
            [relative_scores, np.where(allowed.any(axis=0), EXCLUDED_SCORE, 0)]
        )


def fit_language_model(
    docs: DataFrame,
    *,
    text_column: str = "text",
    language_column: str = "lang",
    documents_per_language: int = 5000,
) -> LanguageModel:
    """Fit a model by counting n-grams and scripts per language on the executors.

    A language with more than ``documents_per_language`` documents is downsampled to about that many
    by text hash. Rows whose language is null or ``und`` are ignored; if no rows remain, the model is
    empty. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    language = F.col(language_column).cast("string").alias("lang")
    labelled = docs.select(language, sanitize_text(text_column).alias("text")).filter(
        F.col("lang") != UNDETERMINED
    )
    doc_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} holds more than {MAX_LANGUAGES} languages")
    if not doc_counts:
        return LanguageModel(
            (), np.zeros((0, BUCKETS), np.float32), np.zeros((0, SCRIPT_COUNT), bool)
        )

    languages = tuple(name for name, _ in doc_counts)
    language_index = (
        F.array_position(F.lit(list(languages)), F.col("lang")).cast("int") - 1
    )
    population = F.lit([count for _, count in doc_counts])[language_index]
    sampled = labelled.filter(
        F.pmod(F.xxhash64("text"), population) < documents_per_language
    )
    limit_arrow_batch_size(sampled)
    partial_counts = sampled.select(
        language_index.alias("language"), "text"
    ).mapInArrow(_count_ngrams_and_scripts, "language int, cell int, count double")
    cells = (
        partial_counts.groupBy("language", "cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    counts = np.zeros((len(languages), BUCKETS + SCRIPT_COUNT), np.float32)
    counts[cells["language"].to_numpy(), cells["cell"].to_numpy()] = cells[
        "count"
    ].to_numpy()
    counts[:, _NO_NGRAM] = 0
    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1)
        for part in np.hsplit(counts, [BUCKETS])
    )
    smoothed = (
        1 - BACKGROUND_SHARE
    ) * ngram_freqs + BACKGROUND_SHARE * ngram_freqs.mean(axis=0)
    return LanguageModel(
        languages,
        np.log(smoothed + 1e-12).astype(np.float32),
        script_freqs >= MIN_SCRIPT_SHARE,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_column: str = "text",
    switch_penalty: float = 8.0,
) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` and ``spans`` columns, without a shuffle.

    ``spans`` have ``start``, ``end`` (code points, end exclusive) and ``lang``. ``lang_pred`` is the
    language whose spans contain the most words; ties go to the more frequent language. ``score`` is
    its fraction of the words multiplied by its probability given those words.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model
    is empty. Words in a script that no language uses form ``und`` spans, and a text with only such
    words gets the most frequent language with score 0. Texts are never truncated, and duplicate
    rows get the same prediction.
    """
    predict = partial(_predict_languages, model, switch_penalty)
    return add_computed_columns(
        docs,
        sanitize_text(text_column),
        predict,
        _PREDICTION_SCHEMA,
        _slice_bytes(model),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    wanted: Sequence[str] | None = None,
    min_score: float = 0.5,
    text_column: str = "text",
    language_column: str = "lang",
    switch_penalty: float = 8.0,
) -> DataFrame:
    """Keep rows that are mostly in one ``wanted`` language (any by default), and write it to ``language_column``.

    Texts that ``identify_languages`` labels ``und``, including null and empty ones, are dropped.
    Other columns are unchanged.
    """
    pred_column = unique_column_name(docs, "language")
    score_column = unique_column_name(docs, "score")

    def predict(texts: pa.Array) -> Columns:
        predictions = _predict_languages(model, switch_penalty, texts)
        return {
            pred_column: predictions["lang_pred"],
            score_column: predictions["score"],
        }

    scored = add_computed_columns(
        docs,
        sanitize_text(text_column),
        predict,
        f"{pred_column} string, {score_column} double",
        _slice_bytes(model),
    )
    is_wanted = F.col(pred_column).isin(
        list(model.languages if wanted is None else wanted)
    )
    filtered = scored.filter(is_wanted & (F.col(score_column) >= min_score))
    return filtered.withColumn(language_column, F.col(pred_column)).drop(
        pred_column, score_column
    )


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return each word's state on the Viterbi path through its text. ``scores`` has one row per state.

    All texts are decoded together. Words are packed in time-major order (all first words, then all
    second words, and so on), longest text first, so each step is one vectorized operation on a slice.
    """
    lengths = np.diff(offsets)
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    step_offsets = lengths_to_offsets(np.bincount(positions))
    packed_indices = (
        step_offsets[positions]
        + np.argsort(np.argsort(-lengths, kind="stable"))[
            offsets_to_segment_ids(offsets)
        ]
    )
    transitions = list(
        zip(
            step_offsets[:-2].tolist(),
            step_offsets[1:-1].tolist(),
            np.diff(step_offsets)[1:].tolist(),
            strict=True,
        )
    )

    path_scores = np.empty_like(scores)
    path_scores[:, packed_indices] = scores
    for prev_start, next_start, n_active in transitions:
        prev_scores = path_scores[:, prev_start : prev_start + n_active]
        path_scores[:, next_start : next_start + n_active] += np.maximum(
            prev_scores, np.maximum.reduce(prev_scores) - switch_penalty
        )

    states = path_scores.argmax(axis=0)
    all_indices = np.arange(len(packed_indices))
    keep_state = path_scores >= path_scores.max(axis=0) - switch_penalty
    backpointers = np.where(keep_state, np.arange(len(path_scores))[:, None], states)
    for prev_start, next_start, n_active in reversed(transitions):
        step = slice(prev_start, prev_start + n_active)
        states[step] = backpointers[
            states[next_start : next_start + n_active], all_indices[step]
        ]
    return states[packed_indices]


def _slice_bytes(model: LanguageModel) -> int:
    return LATTICE_BYTES // max(len(model.languages), 4)


def _predict_languages(
    model: LanguageModel, switch_penalty: float, texts: pa.Array
) -> Columns:
    words = Words.split(pc.utf8_lower(texts), of_one_script)
    scores = model.word_scores(words.spellings).take(words.ids, axis=1)
    states = viterbi_decode(scores, words.offsets, switch_penalty)
    labels = pa.array([*model.languages, UNDETERMINED])
    unknown_state = len(model.languages)

    word_counts = np.bincount(
        states * len(texts) + words.texts, minlength=len(labels) * len(texts)
    ).reshape(len(labels), -1)
    word_counts[unknown_state] = 0
    has_letter = words.total(words.spellings.count(LETTER)) > 0
    predictions = np.where(has_letter, word_counts.argmax(axis=0), unknown_state)
    log_likelihoods = segment_sums(
        scores * (states == predictions[words.texts]), words.offsets
    )
    odds = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    confidence = word_counts / np.maximum(words.counts, 1) * odds / odds.sum(axis=0)

    span_offsets = find_segment_offsets(words.texts, states)
    first = span_offsets[:-1]
    last = span_offsets[1:] - 1
    text_starts = words.text_starts[words.texts[first]]
    spans = {
        "start": words.starts[first] - text_starts,
        "end": words.ends[last] - text_starts,
        "lang": labels.take(states[first]),
    }
    return {
        "lang_pred": labels.take(predictions),
        "score": confidence[predictions, np.arange(len(texts))],
        "spans": build_list_array(np.searchsorted(first, words.offsets), spans),
    }


def _count_ngrams_and_scripts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language. The cells after the n-gram buckets count code points by script."""
    counts_by_language: dict[int, np.ndarray] = {}
    for batch in slice_batches(batches):
        for language in batch["language"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            words = Words.split(pc.utf8_lower(texts), of_one_script)
            word_counts = np.bincount(words.ids)
            counts = counts_by_language.setdefault(
                language, np.zeros(BUCKETS + SCRIPT_COUNT)
            )
            offsets, ngrams = _hash_ngrams(words.spellings)
            weights = np.repeat(word_counts.astype(float), np.diff(offsets))
            for buckets in ngrams:
                np.add.at(counts, buckets, weights)
            counts[BUCKETS:] += np.bincount(
                _get_word_scripts(words.spellings),
                word_counts * words.spellings.lengths,
                SCRIPT_COUNT,
            )
    for language, counts in counts_by_language.items():
        cells = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {
                "language": np.full_like(cells, language),
                "cell": cells,
                "count": counts[cells],
            }
        )


def _hash_ngrams(vocabulary: Vocabulary) -> tuple[np.ndarray, list[np.ndarray]]:
    """Pad each word on both sides. Return the word offsets and, per n-gram length, the hash bucket at each position."""
    offsets = lengths_to_offsets(vocabulary.lengths + 1)
    padded = np.zeros(offsets[-1] + MAX_NGRAM_LENGTH, np.uint64)
    padded[concat_ranges(offsets[:-1] + 1, vocabulary.lengths)] = vocabulary.points
    hashes = np.zeros(offsets[-1], np.uint64)
    in_word = np.ones(offsets[-1], bool)
    ngrams = []
    for shift in range(MAX_NGRAM_LENGTH):
        code_points = padded[shift : shift + len(hashes)]
        hashes = splitmix64(hashes + code_points)
        ngrams.append(np.where(in_word, top_bits(hashes, BUCKET_BITS), _NO_NGRAM))
        in_word &= (code_points != 0) | (shift == 0)
    return offsets, ngrams


def _get_word_scripts(vocabulary: Vocabulary) -> np.ndarray:
    return SCRIPT_OF.take(vocabulary.points[vocabulary.offsets[:-1]])
