"""NumPy building blocks for handling many texts at once inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in slices whose working arrays stay within the processor's cache.
_SLICE_BYTES = 1 << 18
_ROW_BYTES = 256


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def odd_constants(count: int) -> np.ndarray:
    """The first `count` of a fixed series of random-looking odd 64-bit numbers."""
    return (
        splitmix64(
            np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        )
        | 1
    )


def lengths_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where pieces of the given lengths start when laid end to end, and where the last ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """`counts[i]` consecutive numbers from each `starts[i]`, end to end."""
    shifts = (starts - counts.cumsum() + counts).repeat(counts)
    return shifts + np.arange(len(shifts))


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal values."""
    edge = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=edge[1:-1])
    edges = edge.nonzero()[0]
    return edges[:-1], edges[1:] - edges[:-1]


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Cut a column of texts into slices of bounded size, but for one long text each."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    starts, _ = find_runs(lengths_to_offsets(sizes)[:-1] // _SLICE_BYTES)
    return (slice(*edges) for edges in pairwise([*starts.tolist(), len(texts)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """The batches, cut by the `text_slices` of a column."""
    return (batch[part] for batch in batches for part in text_slices(batch[column]))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column without nulls, end to end, and the bounds of its values."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow column of lists."""
    bounds = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(bounds, matrix.ravel())


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Probabilities from log odds of any size, without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
