"""NumPy helpers for hashing and for ragged arrays, which are stored as flat values plus row offsets."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def reduce_windows(
    values: np.ndarray, length: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``length`` values by combining subwindows of doubling size, which may overlap."""
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        values = combine(values[:-step], values[step:])
        current_length += step
    return values


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` consecutive hashes."""
    return reduce_windows(
        hashes, length, lambda left, right: mix64(left * GOLDEN_RATIO_64 + right)
    )


def window_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return the start index of every window of ``length`` values that fits within one row of a ragged array."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))


def window_ids(
    ids: np.ndarray, starts: np.ndarray, length: int, within: np.ndarray
) -> np.ndarray:
    """Assign dense zero-based IDs to windows, equal if and only if their ``ids`` and ``within`` values match."""
    codes, base = within, ids.max(initial=0) + 1
    for step in range(length):
        codes = dense_ids(codes * base + ids[starts + step])
    return codes


def dense_ids(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode ``values`` as dense zero-based IDs."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row ``lengths`` to start offsets, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, values.dtype if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by any of the half-open intervals."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def struct_array(fields: dict[str, np.ndarray | pa.Array]) -> pa.StructArray:
    """Combine named columns into an Arrow struct array."""
    return pa.record_batch(fields).to_struct_array()


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative ``values`` as big-endian base-128 varints, returning the bytes and each value's offset.

    The continuation (high) bit is set on every byte of a value except the last.
    """
    shifts = range(7, int(values.max(initial=0)).bit_length(), 7)
    offsets = lengths_to_offsets(
        sum((values >> shift > 0 for shift in shifts), np.ones(len(values), np.int8))
    )
    data = np.empty(offsets[-1], np.uint8)
    data[offsets[1:] - 1] = values & 0x7F
    for offset_from_end, shift in enumerate(shifts, start=2):
        indices = np.flatnonzero(values >> shift)
        data[offsets[indices + 1] - offset_from_end] = values[indices] >> shift | 0x80
    return data, offsets


def decode_varints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode bytes written by ``encode_varints``, returning the values and their offsets in ``data``."""
    offsets = np.append(0, np.flatnonzero(data <= 0x7F) + 1)
    values = data[offsets[1:] - 1].astype(np.int64)
    byte_lengths = np.diff(offsets)
    for offset_from_end in range(2, byte_lengths.max(initial=0) + 1):
        indices = np.flatnonzero(byte_lengths >= offset_from_end)
        values[indices] |= (data[offsets[indices + 1] - offset_from_end] & 0x7F).astype(
            np.int64
        ) << 7 * (offset_from_end - 1)
    return values, offsets
