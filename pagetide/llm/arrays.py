"""NumPy helpers for ragged arrays: variable-length sequences concatenated into one flat array.

`bounds` holds `n + 1` offsets for `n` sequences: sequence `i` spans `bounds[i]:bounds[i + 1]`.
"""

import numpy as np
import pyarrow as pa

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence of integers or booleans."""
    return np.diff(lengths_to_bounds(values)[bounds])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def combine_hashes(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one value into each unsigned 64-bit hash state. Successive calls are order-sensitive."""
    state = (state ^ values) * _HASH_MULTIPLIER
    state ^= state >> np.uint64(32)
    return state * _HASH_MULTIPLIER


def unpack_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes and bounds of a string or binary column, which must have no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of each sequence."""
    offsets = bounds.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def hash_strings(column: pa.Array) -> np.ndarray:
    """Compute an unsigned 64-bit hash of each value, processing it in 8-byte blocks."""
    data, bounds = unpack_binary(column)
    lengths = np.diff(bounds)
    n_blocks = np.maximum((lengths + 7) // 8, 1)
    offsets = 8 * concat_ranges(np.zeros_like(n_blocks), n_blocks)
    sliding_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    remaining = np.repeat(lengths, n_blocks) - offsets
    blocks = sliding_view[np.repeat(bounds[:-1], n_blocks) + offsets]
    blocks &= _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    mixed = combine_hashes(
        combine_hashes(blocks, _HASH_MULTIPLIER), remaining.astype(np.uint64)
    )
    return np.add.reduceat(
        mixed ^ mixed >> np.uint64(29), lengths_to_bounds(n_blocks)[:-1]
    )
