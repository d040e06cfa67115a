"""Tokenisation of text batches into numpy arrays. Character-level work is done once per distinct word."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from closebook.llm.arrays import (
    splitmix64,
    numbered,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_segment_offsets,
    segment_sums,
)

# Unicode blocks of the common scripts, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": (
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
    ),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
SCRIPT_COUNT = len(SCRIPT_RANGES) + 2
"""Script ids start at 2. Id 0 is reserved for non-word characters, and 1 for letters of unlisted scripts."""

SMALL, CAPITAL, DIGIT, SIGN = 1, 2, 4, 8
LETTER = SMALL | CAPITAL


def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    is_letter = np.strings.isalpha(characters)
    conditions = [
        is_letter & np.strings.isupper(characters),
        is_letter,
        np.strings.isdigit(characters),
    ]
    char_classes = np.select(conditions, [CAPITAL, SMALL, DIGIT], SIGN).astype(np.uint8)

    scripts = is_letter.astype(np.uint8)
    scripts[
        [
            point
            for point in range(0x300, 0x2000)
            if unicodedata.category(chr(point)).startswith("M")
        ]
    ] = 1
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 2):
        for first, last in blocks:
            scripts[first : last + 1] *= script_id
    return char_classes, scripts


KIND_OF, SCRIPT_OF = _build_character_tables()


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def between_spaces(points: np.ndarray) -> np.ndarray:
    """Classify code points for whitespace tokenisation: true for anything but ASCII whitespace."""
    return (points != 0x20) & ((points < 0x09) | (points > 0x0D))


def of_one_script(points: np.ndarray) -> np.ndarray:
    """Map code points to script ids, so each word is a run of letters and combining marks in one script."""
    return SCRIPT_OF.take(points)


@dataclass(frozen=True)
class Vocabulary:
    """Distinct words, stored as code points. Word ``i`` is ``points[offsets[i]:offsets[i + 1]]``."""

    points: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_runs(
        cls,
        points: np.ndarray,
        run_offsets: np.ndarray,
        run_indices: np.ndarray | None = None,
    ) -> tuple[np.ndarray, Vocabulary]:
        """Dictionary-encode the runs delimited by ``run_offsets``, or only those in ``run_indices`` if given."""
        buffers = [
            None,
            pa.py_buffer(run_offsets * points.itemsize),
            pa.py_buffer(points),
        ]
        runs = pa.Array.from_buffers(pa.large_binary(), len(run_offsets) - 1, buffers)
        encoded = (
            runs if run_indices is None else runs.take(run_indices)
        ).dictionary_encode()
        _, byte_offsets, data = encoded.dictionary.buffers()
        offsets = (
            np.frombuffer(byte_offsets, np.int64, len(encoded.dictionary) + 1)
            // points.itemsize
        )
        vocab = cls(np.frombuffer(data or b"", np.uint32, offsets[-1]), offsets)
        return encoded.indices.to_numpy().astype(np.int64), vocab

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each word in code points."""
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, stable across tasks."""
        return splitmix64(np.diff(self._running_hash[self.offsets]))

    def prefix_hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of words with at least ``length`` code points, and a hash of each prefix of that length."""
        vocab_ids = np.flatnonzero(self.lengths >= length)
        starts = self.offsets[vocab_ids]
        return (
            vocab_ids,
            self._running_hash[starts + length] - self._running_hash[starts],
        )

    def count(self, class_mask: int) -> np.ndarray:
        """Count the characters in each word whose character class matches ``class_mask``."""
        return segment_sums(KIND_OF.take(self.points) & class_mask > 0, self.offsets)

    @cached_property
    def _running_hash(self) -> np.ndarray:
        positions = concat_ranges(np.zeros_like(self.lengths), self.lengths)
        return np.cumulative_sum(
            splitmix64(positions << 21 | self.points), include_initial=True
        )


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts, with words in text order.

    ``points`` holds all texts, each followed by a line feed; ``text_starts``, ``starts`` and ``ends``
    are offsets into it. The words of text ``i`` span ``offsets[i]:offsets[i + 1]``, and ``ids``
    index into the ``spellings`` vocabulary.
    """

    points: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    ids: np.ndarray
    spellings: Vocabulary

    @classmethod
    def split(
        cls, texts: pa.Array, classify: Callable[[np.ndarray], np.ndarray]
    ) -> Words:
        """Tokenise texts into runs of code points that ``classify`` maps to the same non-zero value."""
        strings = texts.to_pylist()
        points = code_points("\n".join([*strings, ""]))
        text_starts = lengths_to_offsets(np.array([len(text) + 1 for text in strings]))

        classes = classify(points)
        run_offsets = find_segment_offsets(classes)
        word_runs = np.flatnonzero(classes[run_offsets[:-1]])
        starts, (ids, vocab) = run_offsets[word_runs], Vocabulary.of_runs(
            points, run_offsets, word_runs
        )
        return cls(
            points,
            text_starts,
            starts,
            run_offsets[word_runs + 1],
            np.searchsorted(starts, text_starts),
            ids,
            vocab,
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def texts(self) -> np.ndarray:
        """The text index of each word."""
        return offsets_to_segment_ids(self.offsets)

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum ``vocab_values``, indexed by vocabulary id, over the words of each text."""
        return segment_sums(vocab_values[self.ids], self.offsets)


@dataclass(frozen=True)
class Shingles:
    """Sliding windows of ``width`` words within each text. A shorter text has one shingle; an empty text has none."""

    words: Words
    width: int

    @cached_property
    def offsets(self) -> np.ndarray:
        """The shingles of text ``i`` span ``offsets[i]:offsets[i + 1]``."""
        return lengths_to_offsets(
            np.maximum(self.words.counts - self.width + 1, self.words.counts > 0)
        )

    @cached_property
    def texts(self) -> np.ndarray:
        """The text index of each shingle."""
        return offsets_to_segment_ids(self.offsets)

    @cached_property
    def first_words(self) -> np.ndarray:
        """The index of each shingle's first word."""
        return concat_ranges(self.words.offsets[:-1], np.diff(self.offsets))

    def hashes(self, word_hashes: np.ndarray) -> np.ndarray:
        """Combine word hashes into one hash per shingle."""
        combined = np.zeros(self.offsets[-1], np.uint64)
        for column in self._columns(word_hashes):
            combined = splitmix64(combined + column)
        return combined

    def exact_ids(self, bits: int = 0) -> np.ndarray:
        """Return collision-free ids: two shingles in this batch share an id if and only if their words match.

        Ids are dense and zero-based, unless they already fit in ``bits``, in which case the costly re-encoding is skipped.
        """
        base = len(self.words.spellings.lengths) + 1
        packed = np.zeros(self.offsets[-1], np.int64)
        bound = 1
        for column in self._columns(self.words.ids + 1):
            if bound * base >= 1 << 63:
                packed, uniques = numbered(packed)
                bound = len(uniques)
            packed = packed * base + column
            bound = bound * base
        return packed if bound <= 1 << bits else numbered(packed)[0]

    def _columns(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array of word values per position in the shingle, zero-padded past the end of a text."""
        pad_width = self.width - 1
        padded = np.zeros(
            len(values) + pad_width * len(self.words.counts), values.dtype
        )
        padded[np.arange(len(values)) + pad_width * self.words.texts] = values
        starts = self.first_words + pad_width * self.texts
        return (padded[position:].take(starts) for position in range(self.width))
