"""SentencePiece encoding and decoding of whole texts.

The sentencepiece library is used only to load the model and normalise text. Segmentation uses the
streaming Viterbi in ``piece_lattice``. All paths converge between two characters that are never adjacent
in a piece, so texts are split there, and each distinct chunk in a batch is segmented only once.
"""

from __future__ import annotations

import os
import sys
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from closebook.llm.arrays import lengths_to_offsets, concat_ranges
from closebook.llm.frames import sanitize_text
from closebook.llm.piece_lattice import NO_PIECE, UNKNOWN, PieceLattice
from closebook.llm.tasks import Columns, add_computed_columns, build_list_array
from closebook.llm.words import Vocabulary, code_points

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"


class PieceModel:
    """A unigram or BPE model. Only the serialized model is sent to executors; each task builds its own lookup tables."""

    def __init__(self, serialized: bytes):
        self.serialized = serialized

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a model file on the submitting machine. Defaults to ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "pass the path of a SentencePiece model, or set TOKENIZER_DIR"
            )
        return cls(
            Path(path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}").read_bytes()
        )

    def __reduce__(self) -> tuple:
        return type(self), (self.serialized,)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        normalised = [self._normalised(text) for text in texts.to_pylist()]
        points = code_points("".join(normalised))
        text_starts = lengths_to_offsets(np.array([len(text) for text in normalised]))
        char_to_index, adjacency = self._neighbours
        char_indices = char_to_index.take(points)
        is_boundary = np.ones(len(points) + 1, bool)
        is_boundary[1:-1] = ~adjacency.take(
            char_indices[:-1] * len(adjacency) + char_indices[1:]
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)

        chunk_ids, unique_chunks = Vocabulary.of_runs(points, boundaries)
        ids, offsets = self._segment(unique_chunks)
        sizes = np.diff(offsets)[chunk_ids]
        return build_list_array(
            lengths_to_offsets(sizes)[np.searchsorted(boundaries, text_starts)],
            ids[concat_ranges(offsets[chunk_ids], sizes)],
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids. Null lists become empty strings; null or unknown ids become U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._processor.unk_id(),
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        joined = pc.binary_join(
            build_list_array(offsets, self._surfaces.take(valid_ids)), pa.scalar(b"")
        )
        return [
            data.decode(errors="replace").removeprefix(self._prefix)
            for data in joined.to_pylist()
        ]

    @cached_property
    def lattice(self) -> PieceLattice:
        """The segmenter. BPE is detected from the scores: merge ranks are integers, log-probabilities are not."""
        scores = self._processor.get_score(list(self._ids.values()))
        return PieceLattice(
            dict(zip(self._ids, scores, strict=True)),
            all(score.is_integer() for score in scores),
        )

    def _segment(self, strings: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-string offsets. Out-of-vocabulary characters use byte fallback or the unknown id."""
        piece_by_end = np.full(len(strings.points), NO_PIECE)
        for end_positions, pieces in self.lattice.stream(
            strings.points, strings.offsets
        ):
            piece_by_end[end_positions] = pieces

        sizes = (piece_by_end != NO_PIECE).astype(np.int64)
        is_unknown = piece_by_end == UNKNOWN
        unknown_points = strings.points[is_unknown]
        has_byte_fallback = self._processor.is_byte(int(self._byte_ids[0]))
        if has_byte_fallback:
            sizes[is_unknown] = np.searchsorted(
                [0, 0x80, 0x800, 0x10000], unknown_points, side="right"
            )
        ids = np.repeat(self._lattice_ids[piece_by_end], sizes)
        if has_byte_fallback:
            utf8 = np.frombuffer(
                unknown_points.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            ids[ids == self._processor.unk_id()] = self._byte_ids[utf8]
        return ids, lengths_to_offsets(sizes)[strings.offsets]

    def _normalised(self, text: str) -> str:
        """Normalise text for the model, keeping plain spaces so a literal ``SPACE_MARK`` is not treated as a space."""
        if self._keeps_text:
            return text and self._prefix + text
        return self._processor.normalize(text).replace(SPACE_MARK, " ")

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialized)

    @cached_property
    def _prefix(self) -> str:
        return " " if self._processor.normalize("a").startswith(SPACE_MARK) else ""

    @cached_property
    def _keeps_text(self) -> bool:
        probe = (
            "  e\u0301"
            + "".join(map(chr, [*range(1, 0xD800), *range(0xE000, 0x10000)]))
            + "  "
        )
        return self._processor.normalize(probe) == (self._prefix + probe).replace(
            " ", SPACE_MARK
        )

    @cached_property
    def _ids(self) -> dict[str, int]:
        """Token ids of the pieces that can match input text. Excludes special pieces such as ``</s>``."""
        processor = self._processor
        all_ids = list(range(self._processor.get_piece_size()))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        entries = zip(
            all_ids,
            processor.id_to_piece(all_ids),
            *(check(all_ids) for check in special_checks),
            strict=True,
        )
        return {
            piece.replace(SPACE_MARK, " "): token_id
            for token_id, piece, *special_flags in entries
            if not any(special_flags)
        }

    @cached_property
    def _lattice_ids(self) -> np.ndarray:
        return np.array([-1, self._processor.unk_id(), *self._ids.values()], np.int32)

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array(
            self._processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )

    @cached_property
    def _neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """An index for each character in a multi-character piece, and a matrix of which pairs are adjacent in a piece."""
        pairs = {
            (ord(left), ord(right))
            for piece in self._ids
            for left, right in pairwise(piece)
        }
        points = np.array(list(pairs), int).reshape(-1, 2)
        unique_points = np.unique(points)
        char_to_index = np.zeros(sys.maxunicode + 1, np.int32)
        char_to_index[unique_points] = np.arange(len(unique_points)) + 1
        adjacency = np.zeros((len(unique_points) + 1,) * 2, bool)
        adjacency[*char_to_index[points].T] = True
        return char_to_index, adjacency

    @cached_property
    def _surfaces(self) -> pa.Array:
        """The surface form of each token id, as bytes."""
        surfaces = {
            token_id: bytes([byte])
            for byte, token_id in enumerate(self._byte_ids.tolist())
        }
        surfaces |= {token_id: piece.encode() for piece, token_id in self._ids.items()}
        surfaces[self._processor.unk_id()] = "\N{REPLACEMENT CHARACTER}".encode()
        return pa.array(
            [
                surfaces.get(token_id, b"")
                for token_id in range(self._processor.get_piece_size())
            ]
        )


def encode_texts(
    docs: DataFrame, model: PieceModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``ids``, ``n_tokens`` and ``round_trip`` columns, replacing any with the same names. Does not shuffle.

    ``round_trip`` is true if decoding the ids reproduces the text, which always holds for a model with
    byte fallback and identity normalisation. Null and empty texts have no ids, long texts are not
    truncated, and duplicate rows get the same ids. Strings like ``</s>`` are treated as ordinary text.
    Ties between paths go to the one with the longer last piece.
    """

    def encode_batch(texts: pa.Array) -> Columns:
        ids = model.encode(texts)
        round_trip = pc.equal(pa.array(model.decode(ids), texts.type), texts)
        return {
            "ids": ids,
            "n_tokens": pc.list_value_length(ids),
            "round_trip": round_trip,
        }

    return add_computed_columns(
        docs,
        sanitize_text(text_column),
        encode_batch,
        "ids array<int>, n_tokens long, round_trip boolean",
    )


def decode_ids(
    df: DataFrame, model: PieceModel, *, ids_column: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column, replacing any with the same name. Does not shuffle.

    Null and empty lists decode to an empty string, and control ids are skipped. Null or unknown ids
    and invalid UTF-8 bytes decode to U+FFFD.
    """
    return add_computed_columns(
        df,
        F.col(ids_column),
        lambda ids: {"decoded": model.decode(ids)},
        "decoded string",
    )
