"""PII detection and redaction using candidate generators and gradient-boosted trees.

Email addresses, IPv4 addresses, card numbers and international phone numbers in their strict formats
are *base* spans and are always reported. Looser generators produce additional, overlapping candidates: local
phone numbers, obfuscated addresses, account numbers and access tokens. Boosted trees score each on its
format and context. A candidate is accepted if its calibrated probability meets the threshold for its kind.

    model = fit_pii_model(generate_synthetic_examples(docs))   # or a table of real annotations
    clean = redact_personal_data(docs, model)
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.boosting import BoostedTrees
from closebook.llm.frames import unique_column_name, sanitize_text
from closebook.llm.pii_candidates import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    extract_span_features,
    generate_candidates,
)
from closebook.llm.tasks import Columns, add_computed_columns, map_slices
from closebook.llm.training import Calibration, bounded_sample, within_bytes

CANDIDATE_BATCH_SIZE = 4096
CALIBRATION_FOLDS = 4
"""One in this many texts is held out from training and used for calibration."""

_SPANS_SCHEMA = "spans array<struct<kind: string, start: int, end: int, probability: double, is_base: boolean>>"
_CANDIDATE_SCHEMA = "draw long, kind string, is_true boolean, features array<double>"


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees, their margin-to-probability calibration, and a probability threshold per PII kind."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: Mapping[str, float]


def fit_pii_model(
    annotated_df: DataFrame,
    *,
    precision: float = 0.98,
    max_texts: int = 20_000,
    max_bytes: int = 4 << 20,
) -> PiiModel:
    """Train on ``text`` and ``spans`` (kind, start, end), using at most ``max_texts`` rows and ``max_bytes`` in total.

    A candidate is labelled positive if it exactly matches an annotated span; null spans are treated as empty.
    Each kind's threshold is the lowest value from 0.5 up that achieves ``precision`` on held-out candidates.
    A kind that never achieves it adds no spans, so a model fitted on empty input detects only base spans.
    """
    texts = annotated_df.select(sanitize_text("text").alias("text"), "spans")
    with within_bytes(
        bounded_sample(texts, F.struct("text", "spans"), max_texts), max_bytes
    ) as sample:
        candidates = (
            map_slices(sample, _labelled_candidates, _CANDIDATE_SCHEMA)
            .toArrow()
            .sort_by("draw")
        )
    n_features = len(extract_span_features("", Span("secret", 0, 0)))
    features = (
        pc.list_flatten(candidates["features"]).to_numpy().reshape(-1, n_features)
    )
    labels, kinds = candidates["is_true"].to_numpy(), candidates["kind"].to_numpy()
    held_out = candidates["draw"].to_numpy() % CALIBRATION_FOLDS == 0

    trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
    margins, labels, kinds = (
        trees.margins(features[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    calibration = Calibration.fit(margins, labels)
    probabilities = calibration(margins)
    thresholds = {
        kind: find_min_threshold(
            probabilities[kinds == kind], labels[kinds == kind], precision
        )
        for kind in KINDS
    }
    return PiiModel(trees, calibration, thresholds)


def find_min_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold in 0.50, 0.51, ..., 0.99 that accepts candidates at ``precision``, else infinity."""
    for threshold in np.arange(50, 100) / 100:
        accepted_labels = labels[probabilities >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= precision:
            return float(threshold)
    return np.inf


def find_personal_data(
    docs: DataFrame, model: PiiModel, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``spans`` column of detected PII, replacing any with the same name. Does not shuffle.

    A span has ``kind``, ``start``, ``end`` (code points, end exclusive), ``probability`` and ``is_base``.
    Spans are ordered by kind as in ``KINDS``, then by start. Overlapping candidates are resolved by highest
    probability, then longest span, then earliest start. Null and empty texts have no spans, long texts
    are not truncated, and duplicate rows get the same spans.
    """

    def detect_batch(texts: pa.Array) -> Columns:
        spans_by_row = dict(_detect_spans(model, texts))
        return {"spans": [spans_by_row.get(row, []) for row in range(len(texts))]}

    return add_computed_columns(
        docs, sanitize_text(text_column), detect_batch, _SPANS_SCHEMA
    )


def redact_personal_data(
    docs: DataFrame, model: PiiModel, *, text_column: str = "text"
) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged. Texts without spans, including null and empty texts, are left
    unchanged, as are all other columns.
    """
    temp_column = unique_column_name(docs, "redacted")
    redacted_df = add_computed_columns(
        docs,
        sanitize_text(text_column),
        partial(_redact_texts, model, temp_column),
        f"{temp_column} string",
    )
    return redacted_df.withColumn(
        text_column, F.coalesce(temp_column, text_column)
    ).drop(temp_column)


def _redact_texts(model: PiiModel, column: str, texts: pa.Array) -> Columns:
    redacted: list[str | None] = [None] * len(texts)
    for row, spans in _detect_spans(model, texts):
        text, parts, cursor = texts[row].as_py(), [], 0
        for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        redacted[row] = "".join([*parts, text[cursor:]])
    return {column: redacted}


def _detect_spans(
    model: PiiModel, texts: pa.Array
) -> Iterator[tuple[int, list[tuple]]]:
    """Yield the row index and spans of each text in the batch that contains PII."""
    rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).to_pylist()
    texts_by_row = {row: texts[row].as_py() for row in rows}
    candidates_by_row = {
        row: generate_candidates(text) for row, text in texts_by_row.items()
    }

    above_threshold: dict[int, dict[Span, float]] = {row: {} for row in rows}
    candidates = (
        (row, span) for row, (_, spans) in candidates_by_row.items() for span in spans
    )
    for batch in batched(candidates, CANDIDATE_BATCH_SIZE):
        margins = model.trees.margins(
            np.array(
                [extract_span_features(texts_by_row[row], span) for row, span in batch]
            )
        )
        for (row, span), probability in zip(
            batch, model.calibration(margins).tolist(), strict=True
        ):
            if probability >= model.thresholds[span.kind]:
                above_threshold[row][span] = probability

    for row, (base_spans, _) in candidates_by_row.items():
        selected = _select_non_overlapping(
            len(texts_by_row[row]), base_spans, above_threshold[row]
        )
        spans = [(*span, 1.0, True) for span in base_spans] + [
            (*span, above_threshold[row][span], False) for span in selected
        ]
        if spans:
            yield row, sorted(spans, key=lambda span: (KINDS.index(span[0]), *span[1:]))


def _select_non_overlapping(
    text_length: int, base_spans: list[Span], probabilities: Mapping[Span, float]
) -> Iterator[Span]:
    """Greedily select the most probable non-overlapping candidates, skipping any fully covered by base spans."""
    base_mask, selected_mask = np.zeros((2, text_length), bool)
    for _, start, end in base_spans:
        base_mask[start:end] = True
    for span in sorted(
        probabilities,
        key=lambda span: (
            -probabilities[span],
            span.start - span.end,
            span.start,
            span.kind,
        ),
    ):
        span_slice = slice(span.start, span.end)
        if not selected_mask[span_slice].any() and not base_mask[span_slice].all():
            selected_mask[span_slice] = True
            yield span


def _labelled_candidates(sample: pa.RecordBatch) -> Columns:
    columns: dict[str, list] = {"draw": [], "kind": [], "is_true": [], "features": []}
    for row in sample.to_pylist():
        true_spans = {
            Span(span["kind"], span["start"], span["end"])
            for span in row["spans"] or ()
            if span
        }
        for span in sorted(set(generate_candidates(row["text"])[1])):
            values = (
                row["draw"],
                span.kind,
                span in true_spans,
                extract_span_features(row["text"], span),
            )
            for column, value in zip(columns.values(), values, strict=True):
                column.append(value)
    return columns
