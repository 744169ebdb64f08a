"""Vectorised text batch utilities for operators that use NumPy inside Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate number of bytes a task processes at a time. A longer text is processed whole.
SLICE_BYTES = 2 * 1024 * 1024
# Minimum size counted per text, because fixed-size outputs use memory even for empty texts.
MIN_TEXT_BYTES = 1024


class Ragged(NamedTuple):
    """A ragged array with one row per text. Row n is ``values[offsets[n]:offsets[n + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))))

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes())

    def parts(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def take(self, indices: np.ndarray) -> "Ragged":
        starts = self.offsets[indices]
        sizes = self.offsets[indices + 1] - starts
        return Ragged.of_sizes(self.values[concat_ranges(starts, sizes)], sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def iter_slice_bounds(texts: pa.Array) -> Iterator[slice]:
    """Split ``texts`` into slices of about SLICE_BYTES to bound task memory regardless of Spark's batch size."""
    sizes = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), MIN_TEXT_BYTES)
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    return (
        batch[bounds]
        for batch in batches
        for bounds in iter_slice_bounds(batch[column])
    )


def encode_utf8(texts: pa.Array, ending: bytes = b" ") -> Ragged:
    """Encode each text as UTF-8 and append ``ending``. Nulls are treated as empty strings."""
    empty, separator = (
        pa.scalar(constant, pa.large_binary()) for constant in (b"", ending)
    )
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, separator
    )
    _, offsets, data = terminated.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(terminated) + 1)
    return Ragged(np.frombuffer(data, np.uint8, offsets[-1]), offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(texts: Ragged) -> Ragged:
    """Split ``encode_utf8`` output on ASCII whitespace and compute a 64-bit hash of each full word."""
    data = texts.values
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Read words in 8-byte chunks and hash each chunk together with its distance from the end of the word.
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) << 3
    remaining_bytes = (np.repeat(lengths, chunk_counts) - chunk_offsets).view(np.uint64)
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    chunks = uint64_view[np.repeat(starts, chunk_counts) + chunk_offsets] << (
        64 - (np.minimum(remaining_bytes, 8) << 3)
    )
    hashes = np.add.reduceat(
        mix64(mix64(chunks) + remaining_bytes), np.cumsum(chunk_counts) - chunk_counts
    )
    return Ragged(hashes, np.searchsorted(starts, texts.offsets))


def hash_shingles(word_hashes: Ragged, shingle_size: int) -> Ragged:
    """Hash each shingle of ``shingle_size`` consecutive words.

    A shorter text yields a single shingle of all its words, and a text with no words yields none.
    """
    sizes = word_hashes.sizes()
    shingle_counts = np.maximum(sizes - shingle_size + 1, sizes > 0)
    # Zero-pad each text so that short texts still fill one shingle.
    starts = word_hashes.offsets[:-1] + shingle_size * np.arange(len(sizes))
    padded = np.zeros(
        len(word_hashes.values) + shingle_size * (len(sizes) + 1), np.uint64
    )
    padded[concat_ranges(starts, sizes)] = word_hashes.values
    combined = np.zeros(len(padded) - shingle_size, np.uint64)
    for offset in range(shingle_size):
        combined = (
            combined * np.uint64(0x9E3779B97F4A7C15)
            + padded[offset : offset - shingle_size]
        )
    return Ragged.of_sizes(
        mix64(combined[concat_ranges(starts, shingle_counts)]), shingle_counts
    )
