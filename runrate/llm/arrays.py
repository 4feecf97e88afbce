"""NumPy helpers for ragged arrays, stored as a flat array of values plus `offsets` marking the row boundaries."""

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finaliser."""
    bits = values.astype(np.uint64)
    bits ^= bits >> 30
    bits *= 0xBF58476D1CE4E5B9
    bits ^= bits >> 27
    bits *= 0x94D049BB133111EB
    bits ^= bits >> 31
    return bits


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_row(counts: np.ndarray) -> np.ndarray:
    """Return the position of each value within its row."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def count_flags_per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true flags in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row as one binary value. Spark copies binary values in bulk, but arrays element by element."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(
    array: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Decode an Arrow string or binary column into flat values and row offsets."""
    array = array.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if not len(array):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = array.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def to_struct_lists(row_offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Build an Arrow array with one list of structs per row."""
    return pa.ListArray.from_arrays(
        row_offsets.astype(np.int32),
        pa.StructArray.from_arrays([*fields.values()], [*fields]),
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)
