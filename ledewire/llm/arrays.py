"""NumPy and Arrow helpers for ragged arrays, stored as a flat array plus row ``offsets``."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def remaining_in_row(offsets: np.ndarray) -> np.ndarray:
    """Return the number of elements from each flat position to the end of its row, inclusive."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row independently, so that floating-point rounding does not depend on other rows."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def join_rows(parts: pa.Array, offsets: np.ndarray, separator: str = "") -> pa.Array:
    """Concatenate the strings or byte strings of each row."""
    rows = pa.ListArray.from_arrays(offsets.astype(np.int32), parts)
    return pc.binary_join(rows, pa.scalar(separator).cast(parts.type))


def unpack(packed: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Reinterpret byte strings as a flat ``dtype`` array and return it with its row offsets."""
    itemsize = np.dtype(dtype).itemsize
    packed = packed.cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(packed) + 1, 8 * packed.offset)
    values = np.frombuffer(
        data or b"", dtype, (offsets[-1] - offsets[0]) // itemsize, offsets[0]
    )
    return values, (offsets - offsets[0]) // itemsize


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -log_odds))
