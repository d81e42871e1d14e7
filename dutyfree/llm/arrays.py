"""NumPy helpers for tasks that process many texts as one flat array."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def segment_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each position."""
    return np.repeat(np.arange(len(lengths)), lengths)


def spread(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Expand the ranges [start, start + length) into one concatenated index array."""
    offsets = segment_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment, returning zero for empty segments."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent [start, end) ranges and return them in sorted order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [max_ends[gaps], max_ends[-1:]]
    )


def find_true_runs(
    mask: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of true values within a group."""
    is_start, is_end = mask.copy(), mask.copy()
    continues_run = mask[1:] & mask[:-1] & (group_ids[1:] == group_ids[:-1])
    is_start[1:] &= ~continues_run
    is_end[:-1] &= ~continues_run
    return np.flatnonzero(is_start), np.flatnonzero(is_end)


def batch_slices(
    sizes: Sequence[int] | np.ndarray, target_size: int
) -> Iterator[slice]:
    """Split items into consecutive batches that exceed `target_size` by at most the size of their last item."""
    batch_starts = np.flatnonzero(
        np.diff(segment_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*batch_starts.tolist(), len(sizes)])
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` consecutive hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of the values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def distinct_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and inverse indices, using hash-based dictionary encoding."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the total count for each."""
    distinct_keys, inverse = distinct_values(keys)
    return distinct_keys, np.bincount(inverse, counts, len(distinct_keys)).astype(
        np.int64
    )


class LookupTable:
    """Vectorized key-value lookup that returns zero for missing keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(keys)
        self._keys = np.append(keys[order], 0)
        self._values = np.append(values[order], 0)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        distinct_keys, inverse = distinct_values(keys)
        positions = np.searchsorted(self._keys[:-1], distinct_keys)
        return np.where(
            self._keys[positions] == distinct_keys, self._values[positions], 0
        ).take(inverse)
