"""Vectorized Viterbi segmentation of words into subword pieces.

Words of equal length are processed as a batch, one character per step. The hashes of all substrings
ending at that position are looked up in the sorted piece keys, and an argmax over the candidates
selects each word's best last piece.

A unigram model scores a path by its pieces' log probabilities. BPE scores are only merge ranks, so
summing them is meaningless. However, the BPE encoding is the unique path on which every pair of
adjacent pieces is unchanged when encoded on its own (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). A BPE transition therefore scores zero if it passes that test, and negative
infinity otherwise.
"""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_NO_PIECE = -1
_TABLE_BITS = 21


class PieceTable:
    """Lookup table of vocabulary pieces, keyed by the polynomial hash of their code points."""

    def __init__(self, ids: Mapping[str, int]):
        self.size = max(ids.values()) + 1
        self.lengths = np.zeros(self.size, np.int64)
        self._hashes, self._shifts = np.zeros((2, self.size), np.uint64)
        for piece, piece_id in ids.items():
            key = 0
            for character in piece:
                key = (key * _BASE + ord(character) + 1) % 2**64
            self._hashes[piece_id], self._shifts[piece_id] = key, pow(
                _BASE, len(piece), 2**64
            )
            self.lengths[piece_id] = len(piece)
        self._ids = np.array(
            sorted(ids.values(), key=self._hashes.__getitem__), np.int32
        )
        self._keys = self._hashes[self._ids]
        self._has_key_like = np.zeros(1 << _TABLE_BITS, bool)
        self._has_key_like[_top_bits(self._keys)] = True

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        """Return the piece id for each hash, or -1. A top-bits prefilter rejects most misses."""
        pieces = np.full(hashes.shape, _NO_PIECE, np.int32)
        may_exist = self._has_key_like[_top_bits(hashes)]
        hashes = hashes[may_exist]
        slots = np.minimum(np.searchsorted(self._keys, hashes), len(self._keys) - 1)
        pieces[may_exist] = np.where(
            self._keys[slots] == hashes, self._ids[slots], _NO_PIECE
        )
        return pieces

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the piece id of each concatenated pair, or -1 if it is not in the vocabulary."""
        return self.probe(
            self._hashes[left] * self._shifts[right] + self._hashes[right]
        )


class MergeHistories:
    """The BPE merge sequence of each piece, with its first and last symbols before every merge."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray, table: PieceTable):
        self._table = table
        self._scores = np.append(scores[: table.size], -np.inf)
        self._first_step = np.zeros(table.size, np.int64)
        self.is_buildable = np.zeros(table.size, bool)
        score_by_piece = {
            piece: float(scores[piece_id]) for piece, piece_id in ids.items()
        }
        steps = []
        for piece, piece_id in ids.items():
            self._first_step[piece_id], symbols = len(steps), list(piece)
            while True:
                merge_scores = [
                    score_by_piece.get(a + b, -np.inf) for a, b in pairwise(symbols)
                ]
                best_score = max(merge_scores, default=-np.inf)
                steps.append((ids[symbols[0]], ids[symbols[-1]], best_score))
                if best_score == -np.inf:
                    break
                i = merge_scores.index(best_score)
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            self.is_buildable[piece_id] = len(symbols) == 1
        self._leftmost, self._rightmost, self._next_merge = map(np.array, zip(*steps))
        self._known_pairs = None

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each pair's concatenated text as the same two pieces."""
        if self._known_pairs is None:
            self._known_pairs = np.full(1 << _TABLE_BITS, -1)
        pair_keys = left.astype(np.int64) * self._table.size + right
        slots = _top_bits(pair_keys.view(np.uint64) * np.uint64(_BASE))
        entries = self._known_pairs[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            entries[misses] = pair_keys[misses] << 1 | self._replay(
                left[misses], right[misses]
            )
            self._known_pairs[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both merge histories and return False where a merge crosses the piece boundary.

        Merges are applied in descending score order, leftmost first on ties.
        """
        is_compatible = np.ones(len(left), bool)
        active_pairs = np.arange(len(left))
        left_step = self._first_step[left]
        right_step = self._first_step[right]
        while len(active_pairs):
            left_score = self._next_merge[left_step]
            right_score = self._next_merge[right_step]
            boundary_score = self._scores[
                self._table.joined(
                    self._rightmost[left_step], self._leftmost[right_step]
                )
            ]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_compatible[active_pairs[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_score, right_score) > -np.inf
            )
            active_pairs = active_pairs[is_active]
            left_step = (left_step + (left_score >= right_score))[is_active]
            right_step = (right_step + (left_score < right_score))[is_active]
        return is_compatible


class Segmenter:
    """Segments words into pieces. The vocabulary must contain every input character."""

    def __init__(
        self, ids: Mapping[str, int], scores: np.ndarray, scores_are_merge_ranks: bool
    ):
        self._table = PieceTable(ids)
        self._merges = (
            MergeHistories(ids, scores, self._table) if scores_are_merge_ranks else None
        )
        if self._merges:
            scores = np.where(self._merges.is_buildable, 0, -np.inf)
        self._scores = np.append(scores[: self._table.size], -np.inf)

    def segment(self, words: np.ndarray) -> np.ndarray:
        """Return the id of the piece ending at each cell of a code point matrix, or -1 if none."""
        backpointers = self._backpointers(words.astype(np.uint64) + 1)
        pieces = np.full(words.shape, _NO_PIECE, np.int32)
        rows = np.arange(len(words))
        ends = np.full(len(words), words.shape[1])
        while len(rows):
            pieces[rows, ends - 1] = last_pieces = backpointers[rows, ends]
            ends = ends - self._table.lengths[last_pieces]
            rows, ends = rows[ends > 0], ends[ends > 0]
        return pieces

    def _backpointers(self, words: np.ndarray) -> np.ndarray:
        """Return the last piece on the best path through each prefix of each word."""
        num_words, word_length = words.shape
        max_piece_length = self._table.lengths.max()
        word_indices = np.arange(num_words)
        hashes = np.zeros((num_words, word_length), np.uint64)
        best_scores = np.zeros((num_words, word_length + 1))
        backpointers = np.full((num_words, word_length + 1), _NO_PIECE, np.int32)
        for end in range(1, word_length + 1):
            starts = np.s_[:, max(end - max_piece_length, 0) : end]
            hashes[starts] = hashes[starts] * np.uint64(_BASE) + words[:, end - 1, None]
            pieces = self._table.probe(hashes[starts])
            path_scores = best_scores[starts] + self._scores[pieces]
            if self._merges:
                transitions = np.nonzero(
                    (path_scores == 0) & (backpointers[starts] != _NO_PIECE)
                )
                is_compatible = self._merges.stay_apart(
                    backpointers[starts][transitions], pieces[transitions]
                )
                path_scores[transitions] = np.where(is_compatible, 0, -np.inf)
            best_indices = word_indices, path_scores.argmax(axis=1)
            best_scores[:, end], backpointers[:, end] = (
                path_scores[best_indices],
                pieces[best_indices],
            )
        return backpointers


def _top_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _TABLE_BITS)).view(np.int64)
