"""Tests for vectorized word splitting and shingling against a pure-Python reference."""

from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm.tasks import SLICE_BYTES, slice_batches
from closebook.llm.words import Shingles, Words, between_spaces, of_one_script

TEXT_LISTS = st.lists(
    st.text("ab é😀\n\t\x1f\xa0", max_size=30), min_size=1, max_size=5
)


def decode_words(words: Words) -> list[str]:
    return [
        "".join(map(chr, words.points[start:end]))
        for start, end in zip(words.starts, words.ends, strict=True)
    ]


@given(TEXT_LISTS, st.integers(1, 9))
@settings(deadline=None, database=None)
def test_shingle_ids_and_hashes_match_iff_words_are_equal(texts, width):
    tokenized = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    expected = [
        tuple(tokens[i : i + width])
        for tokens in tokenized
        if tokens
        for i in range(max(len(tokens) - width + 1, 1))
    ]
    words = Words.split(pa.array(texts), between_spaces)
    shingles = Shingles(words, width)
    assert decode_words(words) == [word for tokens in tokenized for word in tokens]
    for keys in (
        shingles.exact_ids(),
        shingles.hashes(words.spellings.hashes[words.ids]),
    ):
        assert (
            len(set(zip(keys, expected, strict=True)))
            == len(set(keys))
            == len(set(expected))
        )


def test_splits_on_script_change_and_keeps_combining_marks():
    assert decode_words(
        Words.split(pa.array(["abcабв, 12 हिन्दी"]), of_one_script)
    ) == ["abc", "абв", "हिन्दी"]


def test_slices_are_bounded_and_never_split_a_text():
    texts = ["x" * (SLICE_BYTES // 3)] * 7 + ["y" * 3 * SLICE_BYTES, "z"]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches(iter([pa.record_batch({"text": texts})]))
    ]
    assert sum(slices, []) == texts and max(map(len, slices)) == 3
