"""Tests for tokenization: parity with SentencePiece, lossless round trips, and bounded lookahead."""

from __future__ import annotations

import random
import struct
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from closebook.llm import queries
from closebook.llm.piece_lattice import PieceLattice
from closebook.llm.pieces import PieceModel, decode_ids, encode_texts
from closebook.llm.words import code_points
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_dataframe

FRAGMENTS = st.sampled_from(
    ["a", "e", "t", "in", "the", " ", "    ", "\n", "-", "==", ".", "</s>", "ни", "漢"]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=3), max_size=40).map("".join),
    min_size=1,
    max_size=6,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model.serialized)


def build_unigram_model_file(scores):
    """Serialize a synthetic unigram model as protobuf: the pieces, then the trainer and normalizer specs."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = encode_piece("<unk>", 0, 2) + b"".join(
        encode_piece(text, score, 1) for text, score in scores.items()
    )
    return (
        pieces
        + encode_field(2, b"\x18\x01")
        + encode_field(3, encode_field(1, b"identity"))
    )


@given(TEXTS)
@settings(deadline=None, database=None, max_examples=300)
def test_bpe_ids_match_sentencepiece_and_round_trip(model, library, texts):
    ids = model.encode(pa.array(texts))
    assert model.decode(ids) == texts
    for text, actual_ids in zip(texts, ids.to_pylist(), strict=True):
        assert "▁" in text or actual_ids == library.encode(text)


def test_unigram_ids_match_sentencepiece():
    rng = random.Random(0)
    pieces = [
        "".join(letters)
        for size in (1, 2, 3, 4)
        for letters in product("▁abc", repeat=size)
    ]
    scores = {
        piece: -rng.uniform(2, 9)
        for piece in pieces
        if len(piece) == 1 or rng.random() < 0.4
    }
    serialized = build_unigram_model_file(scores)
    texts = [
        "".join(rng.choices(["a", "b", "c", " ", "axb"], k=rng.randrange(200)))
        for _ in range(200)
    ]
    encoded = PieceModel(serialized).encode(pa.array(texts)).to_pylist()
    processor = SentencePieceProcessor(model_proto=serialized)
    for actual_ids, expected_ids in zip(encoded, processor.encode(texts), strict=True):
        assert sorted(actual_ids) == sorted(expected_ids) and processor.decode(
            actual_ids
        ) == processor.decode(expected_ids)


@pytest.mark.parametrize(
    ("max_in_step", "least_commits"),
    [(10**6, 1000), (0, 300)],
    ids=["in step", "alone"],
)
def test_stream_commits_pieces_with_bounded_lookahead(
    model, max_in_step, least_commits
):
    class ReadTrackingArray(np.ndarray):
        read = 0

        def __getitem__(self, positions):
            ReadTrackingArray.read = int(positions.max())
            return np.asarray(self)[positions]

    points = code_points(generate_text(0, 1000).replace(" ", ""))
    commits = model.lattice.stream(
        points.view(ReadTrackingArray), np.array([0, len(points)]), max_in_step
    )
    lags = [ReadTrackingArray.read - int(positions.min()) for positions, _ in commits]
    assert len(lags) > least_commits and max(lags) <= 4 * model.lattice.width


def segment_text(lattice, text, max_in_step):
    commits = lattice.stream(code_points(text), np.array([0, len(text)]), max_in_step)
    return sorted(
        pair
        for positions, pieces in commits
        for pair in zip(positions.tolist(), pieces.tolist(), strict=True)
    )


@pytest.fixture(scope="module")
def tied():
    """Return a synthetic unigram lattice whose paths through a repeated character tie and never converge."""
    return PieceLattice(
        {
            "a": -1.5,
            "aa": -2.5,
            "aaa": -3.0,
            "t": -1.5,
            "the": -2.5,
            "in": -2.0,
            "  ": -1.0,
        },
        False,
    )


@given(TEXTS.map("".join))
@settings(deadline=None, database=None, max_examples=150)
def test_sequential_and_vectorized_segmentation_match(model, tied, text):
    for lattice in (model.lattice, tied):
        assert segment_text(lattice, text, 0) == segment_text(lattice, text, len(text))


@pytest.mark.parametrize("alphabet", ["a", " ", "-", "acgt"])
def test_long_text_without_split_points_matches_sentencepiece(model, library, alphabet):
    texts = ["short", "".join(random.Random(0).choices(alphabet, k=200_001)), ""]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_non_converging_paths_resolve_at_end_of_input_in_linear_time(tied):
    assert [position for position, _ in segment_text(tied, "a" * 300_001, 0)] == list(
        range(0, 300_001, 3)
    )


def test_edge_case_and_long_texts_round_trip(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 400_000), "a" * 5000, " " * 1001]
    docs = with_clashing_columns(documents(spark, texts), "ids", "decoded")
    decoded_rows = collect_ordered(
        decode_ids(encode_texts(docs, model), model), "decoded", "round_trip"
    )
    assert decoded_rows == [(text or "", True) for text in texts]
    assert encode_texts(documents(spark, []), model).count() == 0


def test_decode_handles_null_special_and_invalid_ids(spark, model, library):
    utf8_lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [library.bos_id(), *library.encode("hi")],
        [None, -1, 10**6],
        [utf8_lead_byte_id],
    ]
    decoded_df = decode_ids(
        create_dataframe(
            spark, "doc_id long, ids array<int>", list(enumerate(id_lists))
        ),
        model,
    )
    assert collect_ordered(decoded_df, "decoded") == ["", "", "hi", "�" * 3, "�"]


def test_query_ids_match_sentencepiece(spark, data_dir, library):
    folder = str(data_dir / "sf0.01")
    texts = collect_ordered(queries.read_table(spark, folder, "documents"), "text")
    expected = [(ids, len(ids), True) for ids in library.encode(texts)]
    assert (
        collect_ordered(
            queries.sentence_pieces(spark, folder), "ids", "n_tokens", "round_trip"
        )
        == expected
    )
