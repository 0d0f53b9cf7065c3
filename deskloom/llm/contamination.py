"""Benchmark contamination detection using size-partitioned MinHash containment search.

MinHash finds sets with high Jaccard similarity, which a short item and a long document never have.
As in LSH Ensemble (Zhu, Nargesian, Pu and Miller, VLDB 2016), items are therefore partitioned by
size, and each partition converts the containment threshold to its own Jaccard bound. Documents
are split into windows of each partition's size, which keeps that bound high regardless of
document length. Items shorter than a shingle get one partition per word count, and documents are
shingled at that width for those partitions.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskloom.llm.arrays import (
    lengths_to_offsets,
    odd_constants,
    concat_ranges,
    find_runs,
    split_batches,
)
from deskloom.llm.corpus import (
    IDENTITY_COLUMNS,
    IDENTITY_SCHEMA,
    WHITESPACE,
    join_on_identity,
    identity_keys,
    text_or_empty,
)
from deskloom.llm.shingles import (
    Ragged,
    exact_shingles,
    hash_shingles,
    hash_words,
    min_hashes,
)
from deskloom.operators.lookup import skew_aware_join
from deskloom.sources.workspace import (
    materialize,
    materialize_with_metrics,
    materialize_and_clean_up,
)

_SEPARATORS = WHITESPACE + string.punctuation
_TO_SPACES = bytes.maketrans(_SEPARATORS.encode(), b" " * len(_SEPARATORS))
_MATCH_SCHEMA = f"{IDENTITY_SCHEMA}, item_id long, containment double"
_FILTER_BITS = 22
# A shingle found in at least this many items is boilerplate, such as a shared instruction prefix.
_BOILERPLATE_MIN_COUNT = 8
# Cap on boilerplate excluded from a signature, as a fraction of the shingles required for a match.
_BOILERPLATE_FRACTION = 2 / 3


@dataclass(frozen=True)
class Containment:
    """Settings for containment search.

    A document contains an item if it has at least a `threshold` fraction of the item's `width`-word
    shingles. The false negative probability is at most `miss_rate`, whether the item is quoted
    contiguously or scattered across the document. An item with fewer than `width` words is
    contained if all its words appear consecutively, and is never missed.
    """

    width: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6

    def samples(self, num_shingles: int, num_hashed: int, window: int) -> int:
        """Return the number of MinHash samples, one per band, needed to meet `miss_rate`.

        The signature covers `num_hashed` of the item's `num_shingles` shingles. A sample matches if
        a shared shingle has the minimum hash among both those shingles and its own window. For each
        shingle this has probability above `1 / (num_hashed + window)`. The events are mutually
        exclusive, so their probabilities add regardless of position. In the worst case, all
        shingles excluded from the signature are shared. A single-shingle item always matches its
        window of size one, so one sample is enough.
        """
        if num_shingles == window == 1:
            return 1
        match_prob = (self.threshold * num_shingles - (num_shingles - num_hashed)) / (
            num_hashed + window
        )
        return math.ceil(math.log(self.miss_rate) / math.log1p(-match_prob))

    def words(self, lowercase_texts: pa.Array) -> Ragged:
        """Tokenize lowercased texts and return their word hashes."""
        return hash_words(lowercase_texts, _SEPARATORS)[0]

    def exact(self, lowercase_text: pa.Scalar) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set of one lowercased text."""
        words = lowercase_text.as_buffer().to_pybytes().translate(_TO_SPACES).split()
        return set(exact_shingles(words, self.width))


class _LshIndex(NamedTuple):
    """LSH index for a block of items: sorted band `keys`, their item rows and a membership filter.

    `samples` maps each partition's (width, size) to the maximum band count among its items.
    """

    items: pa.Table
    samples: dict[tuple[int, int], int]
    keys: np.ndarray
    rows: np.ndarray
    present: np.ndarray


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    containment: Containment = Containment(),
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Flag documents that contain items from `benchmark`, which has `item_id` and `text` columns.

    Adds `matches`, the exact `containment` and `item_id` of each match in descending order, and
    `contaminated`, whether there is any match. Word comparison ignores case and ASCII punctuation.
    An item shorter than a shingle matches every document in which its words appear consecutively;
    an item without words matches nothing. Items with identical text report the smallest id.

    The search scans documents without shuffling them. Items are broadcast in blocks of about
    `block_bytes`, with one scan per block. Boilerplate shared by many items counts toward
    containment but is excluded from candidate search, so a document that contains it is not
    compared with all of those items.
    """
    texts = docs.select(*identity_keys(), text_or_empty().alias("text"))

    def find_matches() -> DataFrame:
        items, metrics = materialize_with_metrics(
            _build_item_signatures(benchmark, containment),
            bytes=F.sum(F.octet_length("text") + 16 * F.size("keys")),
        )
        num_blocks = math.ceil((metrics["bytes"] or 1) / block_bytes)
        blocks = (
            items.filter(F.pmod(F.xxhash64("text"), num_blocks) == i)
            for i in range(num_blocks)
        )
        match_rows = reduce(
            DataFrame.union,
            (_search_block(texts, block, containment) for block in blocks),
        )
        matches = F.sort_array(
            F.collect_set(F.struct("containment", "item_id")), asc=False
        )
        return match_rows.groupBy(*IDENTITY_COLUMNS).agg(matches.alias("matches"))

    marked = join_on_identity(
        docs,
        materialize_and_clean_up(docs.sparkSession, find_matches),
        matches=F.array(),
    )
    return marked.withColumn("contaminated", F.size("matches") > 0)


def _build_item_signatures(benchmark: DataFrame, containment: Containment) -> DataFrame:
    """Compute the partition (`width`, `size`) and band `keys` of each item that has words."""
    items = benchmark.groupBy(text_or_empty().alias("text")).agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    schema = "text string, item_id long, width long, shingles array<long>"
    shingled = items.mapInArrow(
        lambda batches: _shingle_batches(batches, containment), schema
    )
    shingled = materialize(shingled.withColumn("item", F.xxhash64("text")))

    item_shingles = shingled.select("item", F.explode("shingles").alias("shingle"))
    boilerplate = (
        item_shingles.groupBy("shingle")
        .count()
        .filter(F.col("count") >= _BOILERPLATE_MIN_COUNT)
    )
    by_frequency = F.sort_array(F.collect_set(F.struct("count", "shingle")), asc=False)[
        "shingle"
    ]
    boilerplate_matches = skew_aware_join(
        item_shingles, boilerplate, ["shingle"], "inner"
    )
    item_boilerplate = boilerplate_matches.groupBy("item").agg(
        by_frequency.alias("stock")
    )

    num_shingles = F.size("shingles")
    max_excluded = (num_shingles * containment.threshold * _BOILERPLATE_FRACTION).cast(
        "int"
    )
    signature_shingles = F.array_except(
        "shingles", F.coalesce(F.slice("stock", 1, max_excluded), F.array())
    )
    signature_inputs = shingled.join(item_boilerplate, "item", "left").select(
        "text",
        "item_id",
        "width",
        num_shingles.alias("count"),
        signature_shingles.alias("signed"),
    )
    schema = "text string, item_id long, width long, size long, keys array<long>"
    return signature_inputs.mapInArrow(
        lambda batches: _minhash_batches(batches, containment), schema
    )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], containment: Containment
) -> Iterator[pa.RecordBatch]:
    """Lowercase each item that has words and add its shingle width and distinct shingle hashes."""
    for batch in split_batches(batches, "text"):
        lowercase_texts = pc.utf8_lower(batch["text"])
        words = containment.words(lowercase_texts)
        widths = np.minimum(words.counts(), containment.width)
        shingle_sets, _ = hash_shingles(words, containment.width).tally()
        shingles = pa.ListArray.from_arrays(
            shingle_sets.bounds, shingle_sets.values.view(np.int64)
        )
        columns = [lowercase_texts, batch["item_id"], widths, shingles]
        names = ["text", "item_id", "width", "shingles"]
        yield pa.record_batch(columns, names).filter(shingle_sets.counts() > 0)


def _minhash_batches(
    batches: Iterator[pa.RecordBatch], containment: Containment
) -> Iterator[pa.RecordBatch]:
    """Add each item's power-of-two partition size and the band keys of its `signed` shingles."""
    for batch in split_batches(batches, "text"):
        shingle_counts = batch["count"].to_pylist()
        hashed_counts = pc.list_value_length(batch["signed"]).to_pylist()
        sizes = [1 << (count - 1).bit_length() for count in shingle_counts]
        sample_counts = list(
            map(containment.samples, shingle_counts, hashed_counts, sizes)
        )
        hashes = pc.list_flatten(batch["signed"]).to_numpy().view(np.uint64)
        signatures = np.stack(
            list(
                min_hashes(
                    hashes, lengths_to_offsets(hashed_counts)[:-1], max(sample_counts)
                )
            ),
            axis=1,
        )
        keys = [
            _band_keys(size, np.arange(count), signature[:count])
            for size, count, signature in zip(sizes, sample_counts, signatures)
        ]
        columns = [batch["text"], batch["item_id"], batch["width"], sizes, keys]
        yield pa.record_batch(columns, ["text", "item_id", "width", "size", "keys"])


def _band_keys(size: int, bands: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (bands << 8 | size.bit_length()) << 32 | hashes


def _filter_slots(hashes: np.ndarray) -> np.ndarray:
    return hashes * odd_constants(1).astype(np.uint32) >> (32 - _FILTER_BITS)


def _search_block(
    texts: DataFrame, block: DataFrame, containment: Containment
) -> DataFrame:
    """Find all matches for one block of items, materialized so the broadcast can be destroyed."""
    items = block.toArrow().combine_chunks()
    keys = pc.list_flatten(items["keys"]).to_numpy()
    order = keys.argsort()
    present = np.zeros(1 << _FILTER_BITS, bool)
    present[_filter_slots(keys.astype(np.uint32))] = True
    rows = pc.list_parent_indices(items["keys"]).to_numpy()[order]
    widths = items["width"].to_numpy()
    sizes = items["size"].to_numpy()
    band_counts = pc.list_value_length(items["keys"]).to_numpy()
    sample_counts = {
        (width, size): int(band_counts[(widths == width) & (sizes == size)].max())
        for width, size in set(zip(widths.tolist(), sizes.tolist()))
    }
    index_fields = (
        items.select(["text", "item_id", "width"]),
        sample_counts,
        keys[order],
        rows,
        present,
    )
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index_fields)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _LshIndex(*broadcast_index.value)
        for batch in split_batches(batches, "text"):
            if matches := list(
                _verify_candidates(pc.utf8_lower(batch["text"]), index, containment)
            ):
                doc_rows, item_rows, scores = map(pa.array, zip(*matches))
                item_ids = index.items["item_id"].take(item_rows).combine_chunks()
                columns = [
                    *batch.select(IDENTITY_COLUMNS).take(doc_rows).columns,
                    item_ids,
                    scores,
                ]
                yield pa.record_batch(
                    columns, [*IDENTITY_COLUMNS, "item_id", "containment"]
                )

    try:
        return materialize(texts.mapInArrow(scan_batches, _MATCH_SCHEMA))
    finally:
        broadcast_index.destroy()


def _verify_candidates(
    lowercase_texts: pa.Array, index: _LshIndex, containment: Containment
) -> Iterator[tuple[int, int, float]]:
    """Yield (document row, item row, exact containment) for candidates that meet the threshold."""
    pairs = _find_candidates(containment.words(lowercase_texts), index)
    for start, count in zip(*find_runs(pairs >> 32)):
        doc_row = int(pairs[start] >> 32)
        doc_shingles = {}
        for item_row in (pairs[start : start + count] & 0xFFFFFFFF).tolist():
            if (width := index.items["width"][item_row].as_py()) not in doc_shingles:
                doc_shingles[width] = replace(containment, width=width).exact(
                    lowercase_texts[doc_row]
                )
            item_shingles = containment.exact(index.items["text"][item_row])
            if (
                score := len(item_shingles & doc_shingles[width]) / len(item_shingles)
            ) >= containment.threshold:
                yield doc_row, item_row, score


def _find_candidates(words: Ragged, index: _LshIndex) -> np.ndarray:
    """Return pairs that share a band key in any window, packed as `doc_row << 32 | item_row`."""
    pairs = [np.empty(0, np.int64)]
    shingles_by_width = {
        width: hash_shingles(words, width) for width in {w for w, _ in index.samples}
    }
    for (width, size), num_samples in index.samples.items():
        shingles = shingles_by_width[width]
        window_counts = -(-shingles.counts() // size)
        doc_rows = np.arange(len(window_counts)).repeat(window_counts)
        starts = shingles.bounds[doc_rows] + size * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        signatures = np.stack(list(min_hashes(shingles.values, starts, num_samples)))
        bands, windows = np.nonzero(index.present.take(_filter_slots(signatures)))
        keys = _band_keys(size, bands, signatures[bands, windows])
        match_starts = index.keys.searchsorted(keys)
        match_counts = index.keys.searchsorted(keys, "right") - match_starts
        pairs.append(
            doc_rows[windows].repeat(match_counts) << 32
            | index.rows[concat_ranges(match_starts, match_counts)]
        )
    return np.unique(np.concatenate(pairs))
