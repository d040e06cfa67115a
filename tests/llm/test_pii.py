"""Tests for PII detection: base spans against reference rules, plus boosted-tree detections. All data is synthetic."""

from __future__ import annotations

import hashlib
import re
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm import queries
from closebook.llm.boosting import BoostedTrees
from closebook.llm.pii import (
    find_personal_data,
    fit_pii_model,
    find_min_threshold,
    redact_personal_data,
)
from closebook.llm.pii_candidates import generate_candidates
from closebook.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered,
    generate_text,
    with_clashing_columns,
)

FRAGMENTS = [
    "a",
    "b.c",
    "@",
    "@x.y",
    ".",
    "-",
    "+",
    "_",
    " ",
    "\n",
    "(",
    ")",
    "é",
    "😀",
    "1",
    "0",
    "007",
    "255",
    "256",
]
NUMBERS = ["1.2.3", "4111 1111 1111 1111", "4111111111111112", "+1 (555) 010"]


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(digits[-1::-2])
        + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(
        generate_synthetic_examples(
            documents(
                spark,
                [*EDGE_CASE_TEXTS, *(generate_text(seed, 80) for seed in range(50))],
            )
        )
    )


@given(st.lists(st.sampled_from(FRAGMENTS + NUMBERS), max_size=14).map("".join))
@settings(deadline=None, database=None, max_examples=1500)
def test_base_spans_are_leftmost_matches_that_pass_validation(text):
    assert sorted(generate_candidates(text)[0]) == sorted(find_reference_spans(text))


@pytest.mark.parametrize("unit", ["a", "1", "a.", "A1", ":", "+1", "(", "a@"])
def test_scans_long_repetitive_text_in_linear_time(unit):
    text = f"{unit * 200_000} kim@example.test"
    assert ("email", len(text) - 16, len(text)) in generate_candidates(text)[0]


def test_streams_numeric_table_candidates_with_bounded_memory():
    table = "123 456 789 012 345 678 901 234\n" * 2000
    tracemalloc.start()
    try:
        num_candidates = sum(1 for _ in generate_candidates(table)[1])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert num_candidates > 40_000 and peak_bytes < 200_000


def test_boosted_trees_learn_feature_interactions():
    features = np.random.default_rng(0).random((3000, 4))
    labels = (features[:, 0] > 0.3) != (features[:, 2] > 0.6)
    trees = BoostedTrees.fit(features[:2000], labels[:2000])
    assert np.mean((trees.margins(features[2000:]) > 0) == labels[2000:]) > 0.97


def test_finds_lowest_threshold_meeting_target_precision():
    probabilities = np.array([0.555, 0.655, 0.9, 0.9])
    labels = np.array([True, False, True, True])
    assert [
        find_min_threshold(probabilities, labels, precision) for precision in (0.7, 0.9)
    ] == [0.5, 0.66]
    assert find_min_threshold(probabilities, ~labels, 0.9) == np.inf


def test_redacts_based_on_format_and_context(spark, model):
    hex_digest = "3f786850e387550fdab836ed7e6dc881de23001b"
    cases = {
        "write to kim@example.test today": "write to [EMAIL] today",
        "ask maria [at] example [dot] org first": "ask [EMAIL] first",
        "reach us on (555) 234-0199 at noon": "reach us on [PHONE] at noon",
        "phone: 5552340199": "phone: [PHONE]",
        "see +1 (843) 555-7672 170.106.47.218 there": "see [PHONE] [IP] there",
        "pay to DE89 3704 0044 0532 0130 00 soon": "pay to [IBAN] soon",
        "the form says 219-49-9999.": "the form says [SSN].",
        f'token = "{hex_digest}"': 'token = "[SECRET]"',
    }
    non_pii_texts = [
        "order 5552340199",
        f"commit {hex_digest}",
        "on 2024-05-17, about 1 250 000 came",
        "ref 4111111111111112",
    ]
    docs = with_clashing_columns(
        documents(spark, [*cases, *non_pii_texts, *EDGE_CASE_TEXTS]),
        "_redacted",
        "spans",
    )
    redacted_df = redact_personal_data(docs, model)
    assert redacted_df.columns == docs.columns
    assert collect_ordered(redacted_df, "text") == [
        *cases.values(),
        *non_pii_texts,
        *EDGE_CASE_TEXTS,
    ]


def test_untrained_model_finds_only_base_spans(spark):
    empty_df = documents(spark, [])
    untrained_model = fit_pii_model(generate_synthetic_examples(empty_df, examples=0))
    (spans,) = collect_ordered(
        find_personal_data(
            documents(spark, ["😀 10.0.0.1 or (555) 234-0199"]), untrained_model
        ),
        "spans",
    )
    assert [tuple(span) for span in spans] == [("ip", 2, 10, 1.0, True)]
    assert find_personal_data(empty_df, untrained_model).count() == 0


def test_query_counts_and_hashes_base_spans_and_ignores_plain_prose(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    docs = queries.read_table(spark, folder, "documents")
    for row in queries.personal_data(spark, folder).join(docs, "doc_id").collect():
        base_spans = [
            ":".join(map(str, span)) for span in find_reference_spans(row.text)
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{pii_type}"]
            == sum(span.startswith(pii_type) for span in base_spans)
            for pii_type in REFERENCE_FORMATS
        )
        assert set(base_spans) <= set(row.spans.split(",")) and (
            not row.spans or re.search("[0-9@]", row.text)
        )
