"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` symbols in about log2(width) passes."""
    hashes = symbols.astype(np.uint64, copy=False)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * (mix64(np.array([current_width])) | 1)
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return mix64(hashes)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    offsets[1:] = np.cumsum(counts)
    return offsets


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the sequence index of each flattened element, given the sequence lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each (start, count) pair."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and every position where any key changes."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a run-start mask to start offsets, followed by the final end offset."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def iter_runs(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(key, slice)`` for each run of consecutive equal keys."""
    for start, end in pairwise(run_offsets(mark_run_starts(keys)).tolist()):
        yield int(keys[start]), slice(start, end)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(mark_run_starts(sorted_values))
    return sorted_values[offsets[:-1]], np.diff(offsets)


def isin_sorted(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Test each value for membership in ``members``, which must be sorted."""
    if not len(members):
        return np.zeros(len(values), bool)
    return members[np.searchsorted(members[:-1], values)] == values


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Stably argsort non-negative integers; several times faster if key + index fit in 63 bits."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64) << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & (1 << index_bits) - 1


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices of similar weight, each exceeding ``limit`` by at most one item."""
    offsets = counts_to_offsets(weights + 1)
    num_chunks = -(-int(offsets[-1]) // limit)
    return (
        chunk
        for _, chunk in iter_runs(offsets[:-1] * num_chunks // max(offsets[-1], 1))
    )


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node of an in-memory graph with the minimum node id in its connected component."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric Arrow list column into values and offsets, treating null lists as empty."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), counts_to_offsets(lengths)
