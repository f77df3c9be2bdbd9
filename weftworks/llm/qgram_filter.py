"""Approximate passage matching by edit distance: a lossless q-gram filter, then banded alignment.

A passage of ``m`` characters that occurs with at most ``k`` edits shares at least
``m + 1 - q (k + 1)`` q-grams with the text (Jokinen and Ukkonen, 1991), all within ``k + 1``
adjacent diagonals (Rasmussen, Stoye and Myers, 2006). A band of that width starts at every
diagonal. Only bands that meet this hit threshold are aligned.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from weftworks.llm import arrays
from weftworks.llm.words import to_code_points

# A q-gram is packed into a 64-bit integer using the low byte of each character. Low-byte
# collisions can only add false positives, and the alignment compares full code points.
Q = 8

_TEXT_SEPARATOR = "\n"
_HITS_AT_ONCE = 1 << 18
_BANDS_PER_BATCH = 4096


class PassageIndex:
    """Q-gram index of single-line passages, each at least ``Q * (max_edits + 1)`` characters."""

    def __init__(self, passages: Sequence[str], max_edits: Sequence[int]):
        self._lengths = np.array([len(passage) for passage in passages])
        self._budgets = np.array(max_edits)
        self._widest = max(max_edits)
        self._least_hits = self._lengths + 1 - Q * (self._budgets + 1)
        self._longest = int(self._lengths.max())
        padded = "".join(passage.ljust(self._longest) for passage in passages)
        self._characters = to_code_points(padded).reshape(len(passages), -1)

        qgram_counts = self._lengths - Q + 1
        passage = arrays.lengths_to_parent_indices(qgram_counts)
        offset = arrays.concat_ranges(0, qgram_counts)
        self._slot_bits = len(passage).bit_length() + 2
        slots = self._slots(self._characters.ravel())[passage * self._longest + offset]
        self._sizes = np.bincount(slots, minlength=1 << self._slot_bits).astype(
            np.int32
        )
        self._firsts = arrays.lengths_to_offsets(self._sizes).astype(np.int32)
        # Adding a text position to an entry gives the packed (passage, diagonal) of that hit.
        self._entries = (passage << 32 | self._longest - offset)[np.argsort(slots)]

    def find(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, passage index and edit distance of each match.

        A (text, passage) pair may appear more than once. Its best match is always included.
        """
        separator = _TEXT_SEPARATOR * (4 * self._widest + Q)
        code_points = to_code_points(separator + separator.join(texts) + separator)
        bands = np.unique(
            np.concatenate([np.empty(0, np.int64), *self._bands(code_points)])
        )
        passage = bands >> 32
        first_diagonal = (bands & 0xFFFFFFFF) - self._longest - self._widest

        distances, ends = np.empty((2, len(bands)), np.int64)
        for start in range(0, len(bands), _BANDS_PER_BATCH):
            chunk = np.s_[start : start + _BANDS_PER_BATCH]
            distances[chunk], ends[chunk] = self._align(
                code_points, passage[chunk], first_diagonal[chunk]
            )
        boundaries = (
            np.cumsum([len(text) + len(separator) for text in texts])
            + len(separator) // 2
        )
        is_match = distances <= self._budgets[passage]
        return (
            np.searchsorted(boundaries, ends[is_match]),
            passage[is_match],
            distances[is_match],
        )

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        low_bytes = code_points.astype(np.uint8)
        qgrams = np.ndarray(
            max(len(low_bytes) - Q + 1, 0), "<u8", low_bytes, strides=(1,)
        )
        return (qgrams * np.uint64(0x9E3779B97F4A7C15) >> (64 - self._slot_bits)).view(
            np.int64
        )

    def _bands(self, code_points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the packed (passage, rounded first diagonal) of bands that meet the threshold."""
        min_hits = int(self._least_hits.min())
        for hits in self._sorted_hits(code_points):
            shifted_hits = hits[min_hits - 1 :]
            first_indices = np.flatnonzero(
                shifted_hits - hits[: len(shifted_hits)] <= self._widest
            )
            passage = hits[first_indices] >> 32
            last_indices = first_indices + self._least_hits[passage] - 1
            diagonal_span = hits.take(last_indices, mode="clip") - hits[first_indices]
            bands = hits[
                first_indices[
                    (last_indices < len(hits))
                    & (diagonal_span <= self._budgets[passage])
                ]
            ]
            yield np.unique(bands - (bands & 0xFFFFFFFF) % (self._widest + 1))

    def _sorted_hits(self, code_points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield sorted hits per text chunk. Chunks overlap so that every match fits within one."""
        slots = self._slots(code_points)
        slot_sizes = self._sizes[slots]
        positions = np.flatnonzero(slot_sizes > 0)
        slot_offsets = self._firsts[slots[positions]]
        slot_sizes = slot_sizes[positions]
        for start, stop in arrays.bounded_ranges(slot_sizes, _HITS_AT_ONCE):
            chunk = np.s_[start : stop + self._longest + self._widest]
            hits = self._entries[
                arrays.concat_ranges(slot_offsets[chunk], slot_sizes[chunk])
            ]
            hits += np.repeat(positions[chunk], slot_sizes[chunk])
            hits.sort()
            yield hits

    def _align(
        self, code_points: np.ndarray, passage: np.ndarray, first_diagonal: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's minimum edit distance within its band, and the end position."""
        band_offsets = np.arange(3 * self._widest + 1, dtype=np.int32)[:, None]
        text_offsets = np.arange(self._longest + len(band_offsets))[:, None]
        text = code_points.take(first_diagonal + text_offsets, mode="clip")
        costs = np.zeros((len(band_offsets), len(passage)), np.int32)
        for row, passage_chars in enumerate(self._characters[passage].T):
            next_costs = costs + (text[row : row + len(band_offsets)] != passage_chars)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            next_costs = np.minimum.accumulate(next_costs - band_offsets) + band_offsets
            costs = np.where(row < self._lengths[passage], next_costs, costs)
        return (
            costs.min(axis=0),
            first_diagonal + costs.argmin(axis=0) + self._lengths[passage],
        )
