"""MinHash LSH bands, odd sketches (Mitzenmacher, Pagh and Pham, WWW 2014) and exact Jaccard similarity.

An odd sketch hashes each MinHash sample to a bit and flips it. Samples that two texts share cancel in
the XOR of their sketches, so its popcount depends only on the samples that differ. Near duplicates
differ in few samples, so 128 bytes estimate their similarity almost as well as the full signature.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.llm.arrays import (
    distinct_pairs,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    find_segment_offsets,
    segment_sums,
    top_bits,
)
from closebook.llm.tasks import Columns, build_list_array
from closebook.llm.words import Shingles, Words, between_spaces

NUM_PERMUTATIONS = 512
SKETCH_BITS = 1024
SKETCH_WORDS = SKETCH_BITS // 64

SKETCH_SCHEMA = "n_shingles long, bands array<long>, sketch array<long>"

ColumnOrArray = Column | np.ndarray


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if the Jaccard similarity of their word shingle sets is at least ``threshold``.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle counts
    as a single shingle. ``miss_rate`` is the false negative rate of the bands, or of the sketches, for
    a pair exactly at the threshold; it drops sharply at higher similarities.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0.5 <= self.threshold < 1
            or not 1e-12 <= self.miss_rate < 0.5
        ):
            raise ValueError(
                "need shingle_words >= 1, 0.5 <= threshold < 1 and 1e-12 <= miss_rate < 0.5"
            )

    @property
    def banding(self) -> tuple[int, int]:
        """The most selective (bands, rows per band) that meets ``miss_rate`` and fits in the MinHash signature."""
        required_bands = {
            rows: math.log(self.miss_rate) / math.log1p(-(self.threshold**rows))
            for rows in range(1, 33)
        }
        rows = max(
            rows
            for rows, bands in required_bands.items()
            if math.ceil(bands) * rows <= NUM_PERMUTATIONS
        )
        return math.ceil(required_bands[rows]), rows

    @property
    def least_estimate(self) -> float:
        """The lower bound on ``estimated_similarity`` for a pair at the threshold, with confidence ``1 - miss_rate``.

        Each differing sample flips two random bits, which gives the mean and variance of the popcount.
        """
        mean, cross_moment = (
            (self.threshold + (1 - self.threshold) * (1 - k / SKETCH_BITS) ** 2)
            ** NUM_PERMUTATIONS
            for k in (2, 4)
        )
        stddev = math.sqrt((1 - cross_moment) / SKETCH_BITS + cross_moment - mean**2)
        min_parity_bias = mean + NormalDist().inv_cdf(self.miss_rate) * stddev
        return 1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * math.log(min_parity_bias)

    def reached(
        self, numerator: ColumnOrArray, denominator: ColumnOrArray
    ) -> ColumnOrArray:
        """Check whether ``numerator / denominator`` meets the threshold, using exact arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return numerator * threshold.denominator >= denominator * threshold.numerator

    def plausible(self, left: Column, right: Column) -> Column:
        """Check whether two structs of ``n_shingles`` and ``sketch`` could belong to similar texts."""
        sizes = left["n_shingles"], right["n_shingles"]
        sketches_match = (
            estimated_similarity(left["sketch"], right["sketch"]) >= self.least_estimate
        )
        return self.reached(F.least(*sizes), F.greatest(*sizes)) & sketches_match

    def plausible_grid(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of candidate pairs between two matrices with one sketch per row."""
        hamming_distances = np.zeros((len(left), len(right)), np.int16)
        for left_word, right_word in zip(
            left.view(np.uint64).T, right.view(np.uint64).T, strict=True
        ):
            hamming_distances += np.bitwise_count(left_word[:, None] ^ right_word)
        distance_passes = (
            _estimate_jaccard(np.arange(SKETCH_BITS // 2), np.log)
            >= self.least_estimate
        )
        return hamming_distances < distance_passes.sum()

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute the ``SKETCH_SCHEMA`` columns. A text without words has no bands, so it is never a candidate."""
        shingles = self._shingles(texts)
        has_shingles = np.diff(shingles.offsets) > 0
        signatures = _minhash(shingles, has_shingles)

        bands, rows = self.banding
        band_keys = splitmix64(
            signatures[:, : bands * rows].reshape(-1, bands, rows).sum(axis=2)
        ).view(np.int64)
        band_keys += np.arange(bands) - band_keys % NUM_PERMUTATIONS
        bit_indices = np.arange(len(signatures))[:, None] * SKETCH_BITS + top_bits(
            signatures, SKETCH_BITS.bit_length() - 1
        )
        parities = (
            np.bincount(bit_indices.ravel(), minlength=len(signatures) * SKETCH_BITS)
            & 1
        )
        return {
            "n_shingles": np.diff(_build_shingle_sets(shingles, dense=False)[1]),
            "bands": build_list_array(
                lengths_to_offsets(has_shingles * bands), band_keys.ravel()
            ),
            "sketch": build_list_array(
                lengths_to_offsets(has_shingles * SKETCH_WORDS),
                np.packbits(parities).view(np.int64),
            ),
        }

    def confirm(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Check whether each pair's exact Jaccard similarity meets the threshold. Pairs are indices into ``texts``."""
        shingle_ids, offsets = _build_shingle_sets(self._shingles(texts), dense=True)
        sizes = np.diff(offsets)
        overlap = np.zeros(len(left), np.int64)
        in_left = np.zeros(len(shingle_ids), bool)
        for start, stop in pairwise(find_segment_offsets(left)):
            left_shingles = shingle_ids[offsets[left[start]] : offsets[left[start] + 1]]
            right_indices = right[start:stop]
            in_left[left_shingles] = True
            right_shingles = shingle_ids[
                concat_ranges(offsets[right_indices], sizes[right_indices])
            ]
            overlap[start:stop] = segment_sums(
                in_left[right_shingles], lengths_to_offsets(sizes[right_indices])
            )
            in_left[left_shingles] = False
        return self.reached(overlap, sizes[left] + sizes[right] - overlap)

    def _shingles(self, texts: pa.Array) -> Shingles:
        return Shingles(
            Words.split(pc.ascii_lower(texts), between_spaces), self.shingle_words
        )


def estimated_similarity(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity from two odd sketches; null if they have no measurable overlap."""
    return _estimate_jaccard(
        sum(
            F.bit_count(left[word].bitwiseXOR(right[word]))
            for word in range(SKETCH_WORDS)
        ),
        F.log,
    )


def band_number(band_key: Column) -> Column:
    """Return the zero-based band index encoded in a band key."""
    return F.pmod(band_key, F.lit(NUM_PERMUTATIONS)).cast("int")


def _estimate_jaccard(
    hamming_distance: ColumnOrArray, log: Callable[[ColumnOrArray], ColumnOrArray]
) -> ColumnOrArray:
    return 1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * log(
        1 - hamming_distance * (2 / SKETCH_BITS)
    )


def _minhash(shingles: Shingles, has_shingles: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of each text with shingles, hashing each minimum with its permutation index."""
    words = shingles.words
    hashes = top_bits(shingles.hashes(words.spellings.hashes[words.ids]), 32).astype(
        np.uint32
    ) | np.uint32(1)
    starts = shingles.offsets[:-1][has_shingles]
    permuted = np.empty_like(hashes)
    min_hashes = np.empty((NUM_PERMUTATIONS, len(starts)), np.uint32)
    for row, multiplier in zip(
        min_hashes,
        splitmix64(np.arange(NUM_PERMUTATIONS)).astype(np.uint32) | np.uint32(1),
        strict=True,
    ):
        np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), starts, out=row
        )
    return splitmix64(np.arange(NUM_PERMUTATIONS) << 32 | min_hashes.T)


def _build_shingle_sets(
    shingles: Shingles, *, dense: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle ids, with offsets. ``dense`` makes the ids contiguous, for array indexing."""
    id_bits = 63 - len(shingles.offsets).bit_length()
    text_ids, shingle_ids = distinct_pairs(
        shingles.texts, shingles.exact_ids(0 if dense else id_bits), id_bits
    )
    return shingle_ids, np.searchsorted(text_ids, np.arange(len(shingles.offsets)))
