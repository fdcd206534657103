"""SentencePiece segmentation using a suffix array and a lattice of matches.

The words in a batch are concatenated and indexed. Two binary searches per piece find all its
occurrences, which form the lattice edges. Edges are sorted by position and relaxed from left to
right, vectorized across all words.

Unigram models keep the highest-scoring path to each position (Viterbi). BPE does not maximise a
score, but its output is the only path on which every adjacent pair is unchanged when re-encoded in
isolation. Selecting the one edge compatible with its predecessor thus reproduces BPE's ids exactly.
"""

from collections.abc import Sequence

import numpy as np

from ridedesk.llm.arrays import (
    mark_run_starts,
    mix64,
    segment_ids,
    concat_ranges,
    iter_runs,
    stable_argsort,
    value_counts,
)

_MAX_UNICODE_CHAR = "\U0010ffff"
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_BITS = 21


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by their first ``depth`` symbols, using prefix doubling."""
    rank, sorted_depth = codes.astype(np.int64), 1
    while True:
        pairs = rank * (int(rank.max()) + 1)
        pairs[:-sorted_depth] += rank[sorted_depth:]
        order = stable_argsort(pairs)
        sorted_depth = 2 * sorted_depth
        if sorted_depth >= depth:
            return order
        rank[order] = np.cumsum(mark_run_starts(pairs[order]))


class Lattice:
    """Segments text into pieces. The id ``len(pieces)`` represents an unknown character."""

    def __init__(self, pieces: Sequence[str], scores: Sequence[float], merges: bool):
        self.unknown = len(pieces)
        self.lengths = np.array([*map(len, pieces), 1])
        self._width = int(self.lengths.max())
        dtype = f"<U{self._width}"
        self._alphabetical = np.argsort(np.array(pieces, dtype))
        self._lowest = np.array(pieces, dtype)[self._alphabetical]
        self._highest = np.char.ljust(self._lowest, self._width, _MAX_UNICODE_CHAR)
        self._scores = np.array([*scores, min(scores) - _UNKNOWN_PENALTY])
        self._neighbours = _BpePairValidator(pieces, scores) if merges else None

    def segment(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Segment code points and return each piece's start and id. No piece contains NUL."""
        start, piece_ids = self._edges(codes)
        end = start + self.lengths[piece_ids]

        # Split the text into independent segments at positions that no edge crosses.
        max_end = np.zeros(len(codes) + 1, np.int64)
        np.maximum.at(max_end, start + 1, end)
        positions = np.arange(len(max_end))
        is_boundary = np.maximum.accumulate(max_end) == positions
        relative_end = end - np.maximum.accumulate(positions * is_boundary)[start]

        last_piece = np.full(len(max_end), self.unknown)
        best_score = np.zeros(len(max_end))
        edge_order = stable_argsort(relative_end)
        for _, run in iter_runs(relative_end[edge_order]):
            edge = edge_order[run]
            source = start[edge]
            target = end[edge]
            label = piece_ids[edge]
            if self._neighbours:
                prev_piece = np.where(
                    is_boundary[source], self.unknown, last_piece[source]
                )
                selected = self._neighbours.agree(prev_piece, label)
            else:
                path_score = (
                    np.where(is_boundary[source], 0, best_score[source])
                    + self._scores[label]
                )
                order = np.lexsort((source, -path_score, target))
                selected = order[mark_run_starts(target[order])]
                best_score[target[selected]] = path_score[selected]
            last_piece[target[selected]] = label[selected]

        on_path = np.zeros(len(max_end), bool)
        cursors = np.flatnonzero(is_boundary)[1:]
        while len(cursors):
            on_path[cursors] = True
            cursors = cursors - self.lengths[last_piece[cursors]]
            cursors = cursors[~is_boundary[cursors]]
        path_pieces = last_piece[on_path]
        return positions[on_path] - self.lengths[path_pieces], path_pieces

    def _edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and piece id of every vocabulary match and unknown character."""
        order = suffix_array(codes, self._width)
        padded = np.append(codes, np.zeros(self._width - 1, codes.dtype))
        suffixes = np.ndarray(len(codes), self._lowest.dtype, padded, strides=(4,))[
            order
        ]
        first_match = np.searchsorted(suffixes, self._lowest, "left")
        counts = np.searchsorted(suffixes, self._highest, "right") - first_match
        start = order[concat_ranges(first_match, counts)]
        piece_ids = self._alphabetical[segment_ids(counts)]

        is_unknown = np.ones(len(codes), bool)
        is_unknown[start[self.lengths[piece_ids] == 1]] = False
        unknown = np.flatnonzero(is_unknown)
        return np.append(start, unknown), np.append(
            piece_ids, np.full(len(unknown), self.unknown)
        )


class _BpePairValidator:
    """Checks whether BPE encodes the concatenation of two pieces as those same two pieces."""

    def __init__(self, pieces: Sequence[str], scores: Sequence[float]):
        self._pieces = [*pieces, ""]
        self._score_of = dict(zip(pieces, scores))
        self._histories: dict[str, list[tuple[str, str, float]]] = {
            "": [("", "", -np.inf)]
        }
        # Fixed-size cache; each entry packs a pair key with its result in the lowest bit.
        self._remembered = np.full(2**_PAIR_CACHE_BITS, -1)

    def agree(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of piece ids is valid under BPE."""
        keys = left * len(self._pieces) + right
        slots = (mix64(keys) >> 64 - _PAIR_CACHE_BITS).view(np.int64)
        entries = self._remembered[slots]
        misses = np.flatnonzero(entries >> 1 != keys)
        if len(misses):
            new_keys, _ = value_counts(keys[misses])
            results = [
                self._stay_apart(*divmod(key, len(self._pieces)))
                for key in new_keys.tolist()
            ]
            entries[misses] = (new_keys << 1 | results)[
                np.searchsorted(new_keys, keys[misses])
            ]
            self._remembered[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _stay_apart(self, left: int, right: int) -> bool:
        """Replay both pieces' merges and check that no cross-boundary merge takes priority."""
        left_history = self._history(self._pieces[left])
        right_history = self._history(self._pieces[right])
        if right_history[-1][0] != self._pieces[right]:
            return False
        i = j = 0
        while True:
            (_, left_last, left_score), (right_first, _, right_score) = (
                left_history[i],
                right_history[j],
            )
            cross_score = (
                self._score_of.get(left_last + right_first) if left_last else None
            )
            # On tied scores, the leftmost merge takes priority.
            if (
                cross_score is not None
                and cross_score > left_score
                and cross_score >= right_score
            ):
                return False
            if left_score == right_score == -np.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) before each merge and at the end."""
        if piece not in self._histories:
            symbols, history = list(piece), []
            while not history or history[-1][2] > -np.inf:
                scores = [
                    self._score_of.get(a + b, -np.inf)
                    for a, b in zip(symbols, symbols[1:])
                ]
                history.append((symbols[0], symbols[-1], max(scores, default=-np.inf)))
                if scores:
                    idx = scores.index(history[-1][2])
                    symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
            self._histories[piece] = history
        return self._histories[piece]
