"""Vectorised word hashing, shingling and MinHash signatures for batches of texts."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from deskloom.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    splitmix64,
    odd_constants,
    concat_ranges,
)


class Ragged(NamedTuple):
    """A ragged array with one list per text. List `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the length of each list."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.arange(len(self.bounds) - 1).repeat(self.counts())

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return the sorted distinct values of each list and their counts within that list."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_run_start = np.ones(len(values) + 1, bool)
        is_run_start[1:-1] = values[1:] != values[:-1]
        is_run_start[self.bounds] = True
        run_starts = np.flatnonzero(is_run_start)
        return Ragged(
            values[run_starts[:-1]], run_starts.searchsorted(self.bounds)
        ), np.diff(run_starts)


def hash_words(texts: pa.Array, separators: str) -> tuple[Ragged, np.ndarray]:
    """Split texts on the ASCII `separators` and return each word's 64-bit hash and byte length."""
    data, offsets = to_byte_buffer(texts)
    word_byte_lookup = np.ones(256, bool)
    word_byte_lookup[list(separators.encode("ascii"))] = False
    is_word_byte = word_byte_lookup.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte > continues_word[:-1])
    ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
    return (
        Ragged(_hash_spans(data, starts, ends), starts.searchsorted(offsets)),
        ends - starts,
    )


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span by summing its 8-byte chunks, each mixed with its distance from the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    chunk_counts = (ends - starts + 7) >> 3
    offsets = lengths_to_offsets(chunk_counts)
    chunk_starts = (starts - 8 * offsets[:-1]).repeat(chunk_counts) + np.arange(
        0, 8 * offsets[-1], 8
    )
    remaining_bytes = (ends.repeat(chunk_counts) - chunk_starts).view(np.uint64)
    values = uint64_view[chunk_starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        splitmix64(values ^ (remaining_bytes * odd_constants(1))), out=prefix_sums[1:]
    )
    return np.diff(prefix_sums[offsets])


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash each `width`-word shingle in text order. A shorter non-empty text is one shingle."""
    word_counts = words.counts()
    starts = words.bounds[:-1] + np.arange(len(word_counts)) * width
    padded = np.zeros(len(words.values) + (len(word_counts) + 1) * width, np.uint64)
    padded[concat_ranges(starts, word_counts)] = words.values
    sums = np.zeros(len(padded) - width, np.uint64)
    for shift, multiplier in enumerate(odd_constants(width)):
        sums += padded[shift : shift - width] * multiplier
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return Ragged(
        splitmix64(sums[concat_ranges(starts, shingle_counts)]),
        lengths_to_offsets(shingle_counts),
    )


def exact_shingles(words: Sequence[bytes], width: int) -> Iterator[tuple[bytes, ...]]:
    """Return the same shingles as `hash_shingles`, as word tuples instead of hashes."""
    return zip(*(words[shift:] for shift in range(min(width, len(words)))))


def min_hashes(
    hashes: np.ndarray, starts: np.ndarray, num_permutations: int
) -> Iterator[np.ndarray]:
    """Yield the 32-bit MinHash of every segment for each of `num_permutations` fixed permutations.

    `starts` holds increasing segment offsets. Each segment ends where the next one starts, and the
    last extends to the end of `hashes`.
    """
    values = (hashes >> 32).astype(np.uint32) | 1
    permuted = np.empty_like(values)
    for multiplier in odd_constants(num_permutations).astype(np.uint32):
        yield np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
