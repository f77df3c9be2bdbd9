"""A static range asymmetric numeral system (Duda, 2013) with interleaved coders (Giesen, 2014).

Id ``i`` of a block is assigned to lane ``i % num_lanes``. The lanes have 64-bit states, advance in
lockstep and share one stream of 32-bit words. Their final encoder states form the block's
*checkpoint*. Given the checkpoint and the frequency table, a block can be decoded independently.
"""

import numpy as np

_PRECISION = 22
_SLOTS = 1 << _PRECISION
_STATE_LOWER_BOUND = 1 << 32
_IDS_PER_LANE = 512


class CorruptBlockError(ValueError):
    """Raised when a block does not decode to the data that was written."""


def scale_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to the coder's fixed total. Nonzero counts get a frequency of at least 1."""
    is_nonzero = counts > 0
    if is_nonzero.sum() > _SLOTS:
        raise ValueError(f"At most {_SLOTS} distinct ids can be coded.")
    probabilities = counts / max(counts.sum(), 1)
    frequencies = (probabilities * (_SLOTS - is_nonzero.sum())).astype(
        np.int64
    ) + is_nonzero
    frequencies[counts.argmax()] += _SLOTS - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes blocks of ids using a frequency table from :func:`scale_frequencies`."""

    def __init__(self, frequencies: np.ndarray):
        self._frequency = frequencies.astype(np.uint64)
        self._first_slot = np.cumsum(self._frequency) - self._frequency
        ids = np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies)))
        self._id_of_slot = np.repeat(ids, frequencies)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """Encode a block of ids and return its checkpoint and stream."""
        frequencies = self._frequency[ids]
        first_slots = self._first_slot[ids]
        if not frequencies.all():
            raise ValueError("An id is missing from the frequency table.")
        num_lanes = 1 + len(ids) // _IDS_PER_LANE
        states = np.full(num_lanes, _STATE_LOWER_BOUND, "<u8")
        stream = []
        for start in reversed(range(0, len(ids), num_lanes)):
            frequency = frequencies[start : start + num_lanes]
            state = states[: len(frequency)]
            renorm_lanes = np.flatnonzero(state >> (64 - _PRECISION) >= frequency)
            stream.append(state[renorm_lanes].astype("<u4").tobytes())
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << _PRECISION)
                + remainder
                + first_slots[start : start + num_lanes]
            )
        return states.tobytes(), b"".join(reversed(stream))

    def decode(self, checkpoint: bytes, stream: bytes, count: int) -> np.ndarray:
        """Decode a block of ``count`` ids as little-endian unsigned 32-bit integers."""
        if not checkpoint or len(checkpoint) % 8 or len(stream) % 4:
            raise CorruptBlockError("The block is cut short.")
        states = np.frombuffer(checkpoint, "<u8").copy()
        words = np.frombuffer(stream, "<u4")
        ids = np.empty(count, "<u4")
        for start in range(0, count, len(states)):
            state = states[: count - start]
            slot = state & (_SLOTS - 1)
            decoded_ids = self._id_of_slot[slot.view(np.int64)].astype(np.int64)
            ids[start : start + len(state)] = decoded_ids
            remainder = slot - self._first_slot[decoded_ids]
            state[:] = self._frequency[decoded_ids] * (state >> _PRECISION) + remainder
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            if len(renorm_lanes) > len(words):
                raise CorruptBlockError("The block's stream ends early.")
            state[renorm_lanes] = state[renorm_lanes] << 32 | words[: len(renorm_lanes)]
            words = words[len(renorm_lanes) :]
        if len(words) or (states != _STATE_LOWER_BOUND).any():
            raise CorruptBlockError(
                "The block does not lead back to the coder's first state."
            )
        return ids
