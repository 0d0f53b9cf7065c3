"""Near-duplicate detection using MinHash LSH, odd sketch filtering and exact verification.

An odd sketch (Mitzenmacher, Pagh and Pham, WWW 2014) flips one bit for each MinHash sample. Shared
samples cancel when two sketches are XORed, so the remaining bits count the differing samples.
For similar sets these are few and rarely collide, so a 64-byte sketch is nearly as accurate as
the full signature.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskloom.llm import linking
from deskloom.llm.arrays import to_list_array, splitmix64, split_batches
from deskloom.llm.corpus import (
    IDENTITY_COLUMNS,
    IDENTITY_SCHEMA,
    WHITESPACE,
    join_on_identity,
    identity_keys,
    unused_column_name,
    text_or_empty,
)
from deskloom.llm.shingles import (
    Ragged,
    exact_shingles,
    hash_shingles,
    hash_words,
    min_hashes,
)
from deskloom.operators.components import connected_components
from deskloom.operators.lookup import skew_aware_join
from deskloom.sources.workspace import materialize, materialize_and_clean_up

_SKETCH_SCHEMA = f"{IDENTITY_SCHEMA}, doc_id long, n_shingles long, node binary, bands array<long>, odd binary"


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Texts are linked if the Jaccard similarity of their sets of `width`-word shingles is at least
    `threshold`. A pair exactly at the threshold shares no band with probability
    `(1 - threshold ** rows) ** bands`, by default 3 in a million, and is filtered out if its
    sketches differ by `deviations` standard deviations more than expected. A lower threshold
    needs fewer `rows` or more `bands`.
    """

    width: int = 5
    threshold: float = 0.8
    bands: int = 42
    rows: int = 6
    sketch_bits: int = 512
    deviations: float = 5.0

    def estimate(self, hamming_distance: int) -> float:
        """Estimate Jaccard similarity from the Hamming distance between two odd sketches."""
        parity_bias = 1 - 2 * hamming_distance / self.sketch_bits
        if parity_bias <= 0:
            return 0.0
        return max(
            0.0,
            1 + self.sketch_bits * math.log(parity_bias) / (4 * self.bands * self.rows),
        )

    def least_estimate(self) -> float:
        """Return the lowest similarity estimate expected for a pair at the threshold.

        Accounts for the variance from both MinHash sampling and bit collisions in the sketch.
        """
        num_samples = self.bands * self.rows
        jaccard_distance = 1 - self.threshold
        scaled_load = 8 * num_samples * jaccard_distance / self.sketch_bits
        sketch_variance = (
            self.sketch_bits
            * (math.expm1(scaled_load) - scaled_load)
            / (4 * num_samples) ** 2
        )
        sampling_variance = self.threshold * jaccard_distance / num_samples
        return self.threshold - self.deviations * math.sqrt(
            sampling_variance + sketch_variance
        )

    def by_sketches(self, sketches: Sequence[bytes]) -> linking.Test:
        """Return a predicate for whether two odd sketches may belong to near-duplicate texts."""
        bitmaps = [int.from_bytes(sketch, "little") for sketch in sketches]
        scaled_flips = (
            4 * self.bands * self.rows * (1 - self.least_estimate()) / self.sketch_bits
        )
        max_hamming_distance = math.ceil(
            -self.sketch_bits / 2 * math.expm1(-scaled_flips)
        )
        return (
            lambda a, b: (bitmaps[a] ^ bitmaps[b]).bit_count() <= max_hamming_distance
        )

    def by_texts(self, texts: Sequence[bytes]) -> linking.Test:
        """Return a predicate for whether two texts meet the threshold by exact Jaccard similarity."""
        shingle_to_id: dict[tuple[bytes, ...], int] = {}
        bitmaps = []
        for text in texts:
            shingles = exact_shingles(text.lower().split(), self.width)
            shingle_ids = [
                shingle_to_id.setdefault(shingle, len(shingle_to_id))
                for shingle in shingles
            ]
            bits = np.zeros(len(shingle_to_id), bool)
            bits[shingle_ids] = True
            bitmaps.append(
                int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")
            )
        sizes = [bitmap.bit_count() for bitmap in bitmaps]
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()

        def is_linked(a: int, b: int) -> bool:
            intersection = (bitmaps[a] & bitmaps[b]).bit_count()
            return denominator * intersection >= numerator * (
                sizes[a] + sizes[b] - intersection
            )

        return is_linked


def mark_near_copies(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = linking.BLOCK_BYTES,
) -> DataFrame:
    """Group near-duplicate documents into connected components according to `similarity`.

    Adds `n_shingles`, the document's distinct shingle count; `component_id`, the smallest id in its
    group; and `kept`, whether that is the document's own id. Texts are split on ASCII whitespace,
    and ASCII letters are lowercased. A text shorter than a shingle counts as one shingle; a text
    without words is never linked. Rows with the same id and text are kept or dropped together, as
    are the rows of a group whose ids are all null.

    Identical shingle sets are deduplicated first. Sets that share a band and pass the odd sketch
    filter form candidate clusters, and only their texts are compared. No task holds more than two
    blocks of about `block_bytes`, regardless of bucket or cluster size.
    """

    def build_annotations() -> DataFrame:
        assignments = _assign_duplicate_groups(docs, similarity, block_bytes)
        return assignments.select(
            *IDENTITY_COLUMNS, "n_shingles", "component_id"
        ).distinct()

    annotations = materialize_and_clean_up(docs.sparkSession, build_annotations)
    marked = join_on_identity(
        docs, annotations, n_shingles=F.lit(0), component_id=F.col("doc_id")
    )
    return marked.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def remove_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep exactly one row per `mark_near_copies` group, even if ids are duplicated or null."""
    status_col = unused_column_name(docs)

    def classify_duplicates() -> DataFrame:
        assignments = _assign_duplicate_groups(docs, similarity, linking.BLOCK_BYTES)
        duplicates = (
            assignments.groupBy(*IDENTITY_COLUMNS, "leads")
            .count()
            .filter("NOT leads OR count > 1")
        )
        return duplicates.selectExpr(
            *IDENTITY_COLUMNS, f"if(leads, 'repeated', 'dropped') AS {status_col}"
        )

    statuses = materialize_and_clean_up(docs.sparkSession, classify_duplicates)
    unique_docs = join_on_identity(docs, statuses).filter(F.isnull(status_col))
    repeated_keys = statuses.filter(F.col(status_col) == "repeated")
    if repeated_keys.isEmpty():
        return unique_docs.drop(status_col)
    deduplicated = (
        join_on_identity(docs, repeated_keys)
        .filter(F.isnotnull(status_col))
        .dropDuplicates(["doc_id", "text"])
    )
    return unique_docs.union(deduplicated).drop(status_col)


def _assign_duplicate_groups(
    docs: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Return `n_shingles`, `component_id` and `leads` for each row that has words.

    `leads` is true for the canonical document of each group.
    """
    texts = docs.select(
        *identity_keys(), F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    sketches = materialize(
        texts.mapInArrow(lambda b: _sketch_batches(b, similarity), _SKETCH_SCHEMA)
    )
    unique_sets = materialize(
        sketches.groupBy("node").agg(
            F.min(F.struct(*IDENTITY_COLUMNS, "doc_id")).alias("holder"),
            F.first("bands").alias("bands"),
            F.first("odd").alias("payload"),
        )
    )
    comparison_groups = _build_comparison_groups(
        _find_candidate_links(unique_sets, similarity, block_bytes)
    )
    candidates = unique_sets.join(comparison_groups, "node").select(
        "holder.*", "node", "group"
    )
    components = connected_components(
        _verify_links(candidates, texts, similarity, block_bytes)
    )

    assignments = unique_sets.join(components, "node", "left").select(
        "node", "holder", F.coalesce("component", "node").alias("component")
    )
    canonical_docs = assignments.groupBy("component").agg(
        F.min("holder").alias("leader")
    )
    canonical_by_node = skew_aware_join(
        assignments, canonical_docs, ["component"]
    ).select("node", "leader")
    return skew_aware_join(sketches, canonical_by_node, ["node"]).selectExpr(
        *IDENTITY_COLUMNS,
        "n_shingles",
        "leader.doc_id AS component_id",
        "doc_key = leader.doc_key AND text_key = leader.text_key AS leads",
    )


def _find_candidate_links(
    unique_sets: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    buckets = unique_sets.select(F.explode("bands").alias("group"), "node")
    shared_buckets = linking.drop_singleton_groups(
        buckets, F.lit(linking.MIN_MEMBER_WEIGHT)
    )
    members = shared_buckets.join(unique_sets.select("node", "payload"), "node")
    return linking.find_spanning_links(members, similarity.by_sketches, block_bytes)


def _build_comparison_groups(links: DataFrame) -> DataFrame:
    """Map each `node` to every `group` in which its text must be compared.

    A node belongs to at most one candidate cluster (`circle`) per band, and many bands produce
    nearly the same cluster. Each cluster is assigned to the lowest-id cluster it overlaps, so most
    texts are sent to a single group. Merging overlaps transitively would let chains of weakly
    similar texts grow into one giant group.
    """
    endpoints = links.select("circle", F.explode(F.array("a", "b")).alias("node"))
    nodes = materialize(
        endpoints.groupBy("node").agg(F.collect_set("circle").alias("circles"))
    )
    members = nodes.selectExpr(
        "node", "explode(circles) AS circle", "array_min(circles) AS first"
    )
    cluster_groups = members.groupBy("circle").agg(F.min("first").alias("group"))
    return (
        skew_aware_join(members, cluster_groups, ["circle"])
        .select("node", "group")
        .distinct()
    )


def _verify_links(
    candidates: DataFrame, texts: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    grouped_texts = texts.join(candidates, list(IDENTITY_COLUMNS)).groupBy(
        "group", "node"
    )
    members = materialize(
        grouped_texts.agg(F.first("text").cast("binary").alias("payload"))
    )
    weighted_members = linking.drop_singleton_groups(members, linking.payload_weight())
    return linking.find_spanning_links(
        weighted_members, similarity.by_texts, block_bytes
    )


def sketch_sets(
    shingle_sets: Ragged, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return LSH band keys and odd sketches, one row per set. All sets must be non-empty."""
    num_sets = len(shingle_sets.bounds) - 1
    num_samples = similarity.bands * similarity.rows
    signatures = np.stack(
        list(min_hashes(shingle_sets.values, shingle_sets.bounds[:-1], num_samples)),
        axis=1,
    )
    sample_hashes = splitmix64(
        signatures | (np.arange(num_samples, dtype=np.uint64) << 32)
    )
    band_keys = sample_hashes.reshape(num_sets, similarity.bands, similarity.rows).sum(
        axis=2
    )
    num_bits = similarity.sketch_bits
    bit_indices = (sample_hashes % num_bits).view(np.int64) + num_bits * np.arange(
        num_sets
    )[:, None]
    parity = (
        np.bincount(bit_indices.ravel(), minlength=num_sets * num_bits).reshape(
            num_sets, num_bits
        )
        & 1
    )
    return band_keys.view(np.int64), np.packbits(parity.astype(bool), axis=1)


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Sketch every text that has words. Its `node` is a 128-bit digest of its full shingle set."""
    for batch in split_batches(batches, "text"):
        words, _ = hash_words(pc.ascii_lower(batch["text"]), WHITESPACE)
        shingle_sets, _ = hash_shingles(words, similarity.width).tally()
        rows = batch.drop_columns("text").filter(shingle_sets.counts() > 0)
        shingle_sets = Ragged(shingle_sets.values, np.unique(shingle_sets.bounds))
        band_keys, sketches = sketch_sets(shingle_sets, similarity)
        digests = [
            xxhash.xxh3_128_digest(shingle_sets.values[start:end])
            for start, end in pairwise(shingle_sets.bounds)
        ]
        sketch_columns = {
            "n_shingles": shingle_sets.counts(),
            "node": pa.array(digests, pa.binary()),
            "bands": to_list_array(band_keys),
            "odd": pa.array(map(bytes, sketches), pa.binary()),
        }
        yield pa.record_batch(
            dict(zip(rows.column_names, rows.columns)) | sketch_columns
        )
