"""Array helpers for processing Arrow batches inside Spark tasks."""

import ctypes
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def slices(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` of ``column``.

    After the last slice is processed, unused memory is released to the operating system.
    """
    for batch in batches:
        for start, stop in bounded_ranges(byte_lengths(batch[column]), target_bytes):
            yield batch.slice(start, stop - start)
    release_memory()


def release_memory() -> None:
    """Release unused memory held by the Arrow and NumPy allocators.

    Spark reuses Python workers across tasks, several per core. Otherwise each worker would stay at
    its peak memory usage, and all of those peaks would count against the executor at once.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def bounded_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each smaller than ``limit`` excluding its last element."""
    starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // limit)
    return pairwise([*starts.tolist(), len(sizes)])


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch sorted input so that rows with the same key are never split across batches."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches(
            [*(pending.to_batches() if pending else []), batch]
        )
        last_group_start = find_run_starts(
            *(table[key].to_numpy() for key in keys)
        ).max(initial=0)
        if last_group_start:
            yield table.slice(0, last_group_start)
        pending = table.slice(last_group_start)
    if pending:
        yield pending


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to the parent run index of each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, with 0 for nulls."""
    return lists.value_lengths().fill_null(0).to_numpy()


def byte_lengths(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the byte length of each string or binary value, with 0 for nulls."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def dictionary_encode_lists(lists: pa.ListArray) -> tuple[pa.Array, pa.ListArray]:
    """Encode lists of strings as a dictionary and lists of indices, dropping empty strings."""
    strings = lists.flatten()
    is_non_empty = byte_lengths(strings) > 0
    encoded = strings.filter(is_non_empty).dictionary_encode()
    offsets = lengths_to_offsets(is_non_empty)[lengths_to_offsets(list_lengths(lists))]
    return encoded.dictionary, build_list_array(offsets, encoded.indices)


def expand_indices(indices: pa.ListArray, replacements: pa.ListArray) -> pa.ListArray:
    """Replace each index with the values of the corresponding list in ``replacements``."""
    expanded = replacements.take(indices.flatten())
    return build_list_array(
        expanded.offsets.to_numpy()[lengths_to_offsets(list_lengths(indices))],
        expanded.values,
    )


def pack_binary(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Pack the rows between consecutive offsets as binary values, which Spark transfers fastest."""
    values = np.ascontiguousarray(values)
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * row_bytes, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values.reshape(-1))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype | type | str
) -> np.ndarray:
    """Unpack the output of :func:`pack_binary` into a single flat array."""
    return np.frombuffer(b"".join(blobs.to_numpy(zero_copy_only=False)), dtype)
