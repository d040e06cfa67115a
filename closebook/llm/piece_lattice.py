"""Batched streaming Viterbi segmentation over a subword vocabulary.

The lattice has a node after each character, and each node stores its best last piece as a backpointer.
A new piece reaches back at most the maximum piece length, so only paths that end within that window
can still be optimal. Whenever those paths converge on one node, the pieces up to it are final:
they are committed, and their part of the lattice is dropped.

For a unigram model the best path has the highest sum of log-probabilities. A BPE model has merge
ranks instead, and summing those would produce id sequences its language model never saw. However, a
sequence of pieces is the BPE encoding if and only if every adjacent pair re-encodes to the same pair
(Berglund and van der Merwe, 2023). Allowing only such transitions reproduces the model's own ids.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np

from closebook.llm.arrays import top_bits

NO_PIECE, UNKNOWN = 0, 1
"""Reserved lattice ids for the start of a string and an out-of-vocabulary character. Piece ids start at 2."""

MAX_LOCKSTEP_SIZE = 512
"""Longer strings are segmented individually to avoid iterating over a nearly empty batch. The result is the same."""

UNKNOWN_PENALTY = 10
CACHE_BITS = 21
_POINT_BITS = 21

Commit = tuple[np.ndarray, np.ndarray]
"""The end positions and lattice ids of a group of finalised pieces."""


class PieceLattice:
    """Segments strings into the pieces of ``scores``. With ``is_bpe`` the scores are negated merge ranks."""

    def __init__(self, scores: Mapping[str, float], is_bpe: bool):
        self.is_bpe = is_bpe
        self._merits = scores
        self._pieces = ["", "", *scores]
        self._lengths = np.array([0, 1, *map(len, scores)])
        self._scores = np.array(
            [0, min(scores.values()) - UNKNOWN_PENALTY, *scores.values()]
        )
        self.width = int(self._lengths.max())

        # The automaton state is the longest suffix of the input that is a prefix of some piece.
        self._states = sorted(
            {piece[:end] for piece in scores for end in range(len(piece) + 1)}
        )
        self._state_numbers = {
            state: state_id for state_id, state in enumerate(self._states)
        }
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(scores, 2)}

        def find_longest_suffix(text: str) -> int:
            for start in range(len(text)):
                if text[start:] in piece_ids:
                    return piece_ids[text[start:]]
            return UNKNOWN if text else NO_PIECE

        self._longest = np.array(
            [find_longest_suffix(state) or UNKNOWN for state in self._states]
        )
        self._next_shorter = np.array(
            [find_longest_suffix(piece[1:]) for piece in self._pieces]
        )
        self._known_moves = _DirectMappedCache()
        self._known_pairs = _DirectMappedCache()
        self._known_merges: dict[int, list[tuple[float, str, str]]] = {}

    def stream(
        self,
        points: np.ndarray,
        offsets: np.ndarray,
        max_lockstep_size: int = MAX_LOCKSTEP_SIZE,
    ) -> Iterator[Commit]:
        """Yield the pieces of the strings ``points[offsets[i]:offsets[i + 1]]`` as they become final."""
        lengths = np.diff(offsets)
        is_long = lengths > max_lockstep_size
        yield from self._stream_in_step(
            points, offsets[:-1][~is_long], lengths[~is_long]
        )
        for index in np.flatnonzero(is_long):
            yield from self._stream_alone(
                points, int(offsets[index]), int(offsets[index + 1])
            )

    def _stream_alone(
        self, points: np.ndarray, start: int, stop: int
    ) -> Iterator[Commit]:
        """Segment one string, keeping backpointers and path scores only from the last committed node onwards.

        When ties prevent the paths from converging, backtracking runs less and less often to keep the runtime linear.
        """
        lengths, scores, longest, next_shorter, next_state, is_valid_pair = (
            self._plain_tables
        )
        backpointers = [NO_PIECE]
        path_scores = [0.0]
        state = 0
        position = start
        while position < stop:
            window = np.arange(
                position, min(position + max(self.width, len(backpointers) // 2), stop)
            )
            for point in points[window].tolist():
                state = next_state(state, point)
                piece = longest[state]
                best_piece = NO_PIECE
                best_score = -math.inf
                while piece != NO_PIECE:
                    if self.is_bpe:
                        if is_valid_pair(backpointers[-lengths[piece]], piece):
                            best_piece = piece
                            break
                    elif (
                        candidate_score := path_scores[-lengths[piece]] + scores[piece]
                    ) > best_score:
                        best_piece, best_score = piece, candidate_score
                    piece = next_shorter[piece]
                backpointers.append(best_piece)
                path_scores.append(best_score)
            position += len(window)

            ends = set(
                range(
                    len(backpointers) - (self.width if position < stop else 1),
                    len(backpointers),
                )
            )
            while len(ends) > 1:
                ends.remove(end := max(ends))
                ends.add(end - lengths[backpointers[end]])
            convergence_row = row = ends.pop()
            path = []
            while row:
                path.append(row)
                row -= lengths[backpointers[row]]
            if path:
                yield position - len(backpointers) + np.array(path), np.array(
                    [backpointers[row] for row in path]
                )
            del backpointers[:convergence_row], path_scores[:convergence_row]

    @cached_property
    def _plain_tables(self) -> tuple:
        """The lookup tables as lists and memoised functions, which are faster than arrays for scalar access."""
        tables = (
            table.tolist()
            for table in (
                self._lengths,
                self._scores,
                self._longest,
                self._next_shorter,
            )
        )
        return *tables, *map(lru_cache(1 << 16), (self._next_state, self._stay_apart))

    def _stream_in_step(
        self, points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[Commit]:
        """Segment a batch of strings in lockstep, one window at a time, with one vector lane per string."""
        longest_first = np.argsort(-lengths, kind="stable")
        starts = starts[longest_first]
        lengths = lengths[longest_first]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))
        states, committed = np.zeros((2, len(lengths)), np.int64)
        backpointers, path_scores = np.full(
            (1, len(lengths)), NO_PIECE, np.int32
        ), np.zeros((1, len(lengths)))
        first_row = position = 0

        while len(committed):
            backpointers, path_scores = (
                np.pad(rows, ((0, self.width), (0, 0)))
                for rows in (backpointers, path_scores)
            )
            for offset, n_active in enumerate(
                np.trim_zeros(active_counts[position : position + self.width]), position
            ):
                states = self._known_moves.apply(
                    self._next_state,
                    states[:n_active],
                    points[starts[:n_active] + offset],
                )
                self._choose_last_pieces(
                    backpointers,
                    path_scores,
                    offset + 1 - first_row,
                    self._longest[states],
                )
            position += self.width

            n_remaining = active_counts[min(position, len(active_counts) - 1)]
            commit_ends = lengths[: len(committed)].copy()
            commit_ends[:n_remaining] = first_row + self._meeting_rows(
                backpointers[:, :n_remaining]
            )
            lanes = np.flatnonzero(commit_ends > committed)
            boundaries = commit_ends[lanes]
            while len(lanes):
                pieces = backpointers[boundaries - first_row, lanes]
                yield starts[lanes] + boundaries - 1, pieces
                boundaries = boundaries - self._lengths[pieces]
                unfinished = boundaries > committed[lanes]
                lanes = lanes[unfinished]
                boundaries = boundaries[unfinished]

            committed = commit_ends[:n_remaining]
            n_dropped = committed.min(initial=position) - first_row
            backpointers, path_scores, first_row = (
                backpointers[n_dropped:, :n_remaining],
                path_scores[n_dropped:, :n_remaining],
                first_row + n_dropped,
            )

    def _choose_last_pieces(
        self,
        backpointers: np.ndarray,
        path_scores: np.ndarray,
        row: int,
        pieces: np.ndarray,
    ) -> None:
        """Fill a lattice row from the pieces that end there, longest first. Ties go to the longer piece."""
        lanes = np.arange(len(pieces))
        path_scores[row, : len(pieces)] = -np.inf
        while len(lanes):
            predecessors = row - self._lengths[pieces], lanes
            if self.is_bpe:
                is_better = self._known_pairs.apply(
                    self._stay_apart, backpointers[predecessors], pieces
                ).astype(bool)
                is_unresolved = ~is_better
            else:
                candidate_scores = path_scores[predecessors] + self._scores[pieces]
                is_better = candidate_scores > path_scores[row, lanes]
                is_unresolved = True
                path_scores[row, lanes[is_better]] = candidate_scores[is_better]
            backpointers[row, lanes[is_better]] = pieces[is_better]
            pieces = self._next_shorter[pieces]
            remaining = np.flatnonzero(is_unresolved & (pieces != NO_PIECE))
            lanes = lanes[remaining]
            pieces = pieces[remaining]

    def _meeting_rows(self, backpointers: np.ndarray) -> np.ndarray:
        """Return each lane's convergence point: the latest row shared by all paths ending in the final window."""
        n_rows, n_lanes = backpointers.shape
        ends = np.repeat(
            np.arange(n_rows - self.width, n_rows)[:, None], n_lanes, axis=1
        )
        while (is_ahead := ends > ends.min(axis=0)).any():
            ends -= (
                is_ahead * self._lengths[np.take_along_axis(backpointers, ends, axis=0)]
            )
        return ends[0]

    def _next_state(self, state: int, point: int) -> int:
        suffix = self._states[state] + chr(point)
        while suffix not in self._state_numbers:
            suffix = suffix[1:]
        return self._state_numbers[suffix]

    def _merges(self, piece: int) -> list[tuple[float, str, str]]:
        """Return the BPE merge steps for a piece as (next merge score, first symbol, last symbol) tuples."""
        if piece in self._known_merges:
            return self._known_merges[piece]
        symbols = list(self._pieces[piece]) or [""]
        steps = self._known_merges.setdefault(piece, [])
        while True:
            merge_scores = [
                self._merits.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(merge_scores, default=-math.inf)
            steps.append((best_score, symbols[0], symbols[-1]))
            if best_score == -math.inf:
                return steps
            index = merge_scores.index(best_score)
            symbols[index] += symbols.pop(index + 1)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE builds both pieces without merging across their boundary. Ties go to the leftmost merge."""
        left_merges = self._merges(left)
        right_merges = self._merges(right)
        if right_merges[-1][1] != self._pieces[right]:
            return False
        left_step = right_step = 0
        while min(left, right) > UNKNOWN:
            (left_score, _, left_symbol), (right_score, right_symbol, _) = (
                left_merges[left_step],
                right_merges[right_step],
            )
            boundary_score = self._merits.get(left_symbol + right_symbol, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                break
            left_step = left_step + (left_score >= right_score)
            right_step = right_step + (left_score < right_score)
        return True


class _DirectMappedCache:
    """A fixed-size, direct-mapped cache for a single function of two small integers."""

    def __init__(self) -> None:
        self._entries = np.full((1 << CACHE_BITS, 2), -1)

    def apply(
        self,
        function: Callable[[int, int], int],
        first_args: np.ndarray,
        second_args: np.ndarray,
    ) -> np.ndarray:
        """Return the result of ``function`` for each argument pair, calling it only on cache misses."""
        keys = first_args.astype(np.int64) << _POINT_BITS | second_args
        slots = top_bits(
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15), CACHE_BITS
        )
        cached_keys, values = self._entries.take(slots, axis=0).T
        misses = np.flatnonzero(cached_keys != keys)
        if len(misses):
            new_keys, first_indices, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            new_values = np.array(
                [function(*divmod(key, 1 << _POINT_BITS)) for key in new_keys.tolist()]
            )
            self._entries[slots[misses[first_indices]]] = np.column_stack(
                [new_keys, new_values]
            )
            values[misses] = new_values[inverse]
        return values
