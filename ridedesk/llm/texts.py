"""Task-local batches of texts, each stored as a contiguous array of UTF-8 bytes."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridedesk.llm.arrays import (
    to_list_array,
    split_by_weight,
    mix64,
    counts_to_offsets,
    concat_ranges,
)


@dataclass(frozen=True)
class Texts:
    """A batch of texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return copies of the given byte ranges, which may overlap."""
        data = self.data.tobytes()
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def joined(self, starts: np.ndarray, ends: np.ndarray) -> bytes:
        """Concatenate the given byte ranges."""
        data = memoryview(self.data)
        return b"".join(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Return the texts with the given byte ranges removed.

        The ranges must be sorted and disjoint, and each must lie within a single text.
        """
        keep_mask = np.ones(len(self.data), bool)
        keep_mask[concat_ranges(starts, ends - starts)] = False
        removed_before = counts_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return Texts(self.data[keep_mask], self.offsets - removed_before)

    def hashes(self) -> np.ndarray:
        """Return the raw bytes as their own hashes, to match the :class:`Words` interface."""
        return self.data

    def words(self) -> "Words":
        """Split the texts into words on ASCII whitespace."""
        in_word = np.zeros(len(self.data) + 2, bool)
        in_word[1:-1] = (self.data != 0x20) & (self.data - 0x09 > 0x0D - 0x09)
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts.

    Word ``j`` is ``data[starts[j]:ends[j]]``, and the words of text ``i`` begin at ``offsets[i]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return copies of the given word ranges, including the whitespace between words."""
        return Texts(self.data, self.offsets).slices(
            self.starts[starts], self.ends[ends - 1]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in eight-byte chunks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            unused_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
            return mix64(
                mix64(uint64_view[starts] << unused_bits) + remaining.astype(np.uint64)
            )

        hashes = hash_chunks(self.starts, self.ends - self.starts)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        if len(long_words):
            extra_chunks = (self.ends[long_words] - self.starts[long_words] - 1) // 8
            starts = np.repeat(
                self.starts[long_words], extra_chunks
            ) + 8 * concat_ranges(1, extra_chunks)
            tail_hashes = hash_chunks(
                starts, np.repeat(self.ends[long_words], extra_chunks) - starts
            )
            hashes[long_words] += np.add.reduceat(
                tail_hashes, counts_to_offsets(extra_chunks)[:-1]
            )
        return hashes


def split_by_bytes(column: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a column into row slices of about ``max_bytes`` each to bound task memory usage."""
    return split_by_weight(pc.binary_length(column).fill_null(0).to_numpy(), max_bytes)


def encode_distinct(
    texts: Texts, split_offsets: np.ndarray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Tokenize texts by splitting at the given byte offsets and encoding each distinct part once."""
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[split_offsets] = is_boundary[texts.offsets] = True
    parts = Texts(texts.data, np.flatnonzero(is_boundary))
    if not len(parts):
        return to_list_array(np.zeros(0, np.int32), texts.offsets)
    dict_array = parts.to_arrow().dictionary_encode()
    ids = encode(dict_array.dictionary.cast(pa.large_string())).take(dict_array.indices)
    part_offsets = np.searchsorted(parts.offsets, texts.offsets)
    return to_list_array(ids.values, ids.offsets.to_numpy()[part_offsets])
