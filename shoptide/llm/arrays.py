"""NumPy helpers for ragged arrays: variable-length runs stored contiguously in one flat array."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run lengths, return each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and every element that differs from its predecessor."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def pack_strings(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow string or binary array from a byte buffer and ``offsets``, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def unpack_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of an Arrow string or binary array, which must not contain nulls."""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def encode_varints(
    values: np.ndarray, offsets: np.ndarray, ascending: bool = False
) -> pa.Array:
    """Encode runs of non-negative integers as base-128 varint byte strings. ``ascending`` runs are delta-encoded."""
    values = values.astype(np.int64)
    if ascending:
        first_values = values[offsets[:-1]]
        values = np.diff(values, prepend=0)
        values[offsets[:-1]] = first_values
    widths = np.ones(len(values), np.int8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << shift
    byte_offsets = lengths_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        data[positions] = values
        pending = np.flatnonzero(values > 127)
        data[positions[pending]] |= 128
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return pack_strings(data, byte_offsets[offsets])


def decode_varints(
    strings: pa.Array, ascending: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_varints`` into the original integers and their run offsets."""
    data, byte_offsets = unpack_strings(strings)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    offsets = np.searchsorted(ends, byte_offsets)
    widths = np.diff(ends, prepend=-1)
    pending = np.flatnonzero(widths > 1)
    bytes_read = 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[ends[pending] - bytes_read] & 127
        pending = pending[widths[pending] > bytes_read + 1]
        bytes_read = bytes_read + 1
    if ascending:
        prefix_sums = lengths_to_offsets(values)
        values = prefix_sums[1:] - np.repeat(
            prefix_sums[offsets[:-1]], np.diff(offsets)
        )
    return values, offsets
