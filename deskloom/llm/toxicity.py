"""Toxicity scoring with a linear model over naive Bayes-weighted character n-grams.

Each n-gram count is scaled by its log-count ratio between toxic and clean documents (Wang and
Manning, ACL 2012), and a logistic regression is fitted on the result. Regularization is then
weakest on the most discriminative n-grams, which lets the model learn from few examples.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegerType, StructType

from deskloom.llm.arrays import (
    lengths_to_offsets,
    logistic,
    odd_constants,
    concat_ranges,
    split_batches,
    text_slices,
)
from deskloom.llm.corpus import text_or_empty
from deskloom.llm.shingles import Ragged
from deskloom.sources.workspace import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

NGRAM_SIZES = (4, 5, 6, 7)
_EXAMPLES_PER_TASK = 4000
_COUNT_BLOCKS = 64


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over n-grams hashed into `buckets` buckets.

    `telling` holds the informative bucket indices; their `weights` include the log-count ratios.
    """

    buckets: int
    telling: np.ndarray
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        dense_weights = np.zeros(self.buckets, np.float32)
        dense_weights[self.telling] = self.weights
        scores = np.empty(len(texts))
        for chunk in text_slices(texts):
            ngrams, offsets = hash_ngrams(texts[chunk], self.buckets)
            position_scores = dense_weights.take(ngrams).sum(axis=0, dtype=np.float64)
            scores[chunk] = np.add.reduceat(
                position_scores, offsets[:-1]
            ) / _length_norms(offsets)
        return logistic(scores + self.intercept)

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add each document's toxicity probability, in one pass without a shuffle."""

        @F.arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts))

        return docs.withColumn(output_col, predict_probability(text_or_empty()))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> DataFrame:
    """Sample up to `max_examples` documents by ID hash, with their `text` and `label`.

    `labels` has `doc_id` and `label`. Labels other than 0 or 1, including nulls, are ignored, and
    the highest label per document is used. The limit allows the IDs to be broadcast, which avoids
    shuffling the corpus.
    """
    valid_labels = labels.where("label IN (0, 1) AND doc_id IS NOT NULL")
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = deduped_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .distinct()
    )


@scratch_scope()
def fit_toxicity(
    examples: DataFrame,
    label: Column,
    hash_bits: int = 22,
    caution: float = 2.5,
    least_ratio: float = 0.25,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Fit a model on the `text` of all rows whose `label` is 1 (toxic) or 0 (clean).

    N-grams are hashed into 2 ** `hash_bits` buckets. To filter out noise, each log-count ratio is
    shrunk towards zero by `caution` standard errors and kept only if its magnitude still exceeds
    `least_ratio`. `penalty` is the regularization strength, and class weights are balanced.
    If no bucket is informative or a class is missing, the model predicts the smoothed fraction of
    toxic examples for every text, or 0.5 if there are no examples.
    """
    num_buckets = 1 << hash_bits
    train_df = examples.select(
        text_or_empty().alias("text"), label.cast("int").alias("label")
    )
    train_df, counts = materialize_with_metrics(
        train_df.where("label IN (0, 1)"),
        all=F.count("*"),
        toxic=F.count_if(F.col("label") == 1),
    )
    num_toxic = counts["toxic"]
    num_clean = counts["all"] - counts["toxic"]
    prior_log_odds = math.log((num_toxic + 1) / (num_clean + 1))
    baseline_model = ToxicityModel(
        num_buckets, np.empty(0, int), np.empty(0), prior_log_odds
    )
    if not (num_toxic and num_clean):
        return baseline_model

    num_tasks = math.ceil(counts["all"] / _EXAMPLES_PER_TASK)
    selected, ratios = _select_informative_buckets(
        train_df.coalesce(num_tasks), num_buckets, caution, least_ratio
    )
    if not len(selected):
        return baseline_model

    weight = F.when(F.col("label") == 1, num_clean / num_toxic).otherwise(1.0)
    vectors = materialize(
        _build_feature_vectors(train_df, num_buckets, selected, ratios)
    ).withColumn("weight", weight)
    model = LogisticRegression(
        regParam=penalty / (2 * num_clean),
        weightCol="weight",
        standardization=False,
        maxIter=50,
    ).fit(vectors)
    return ToxicityModel(
        num_buckets, selected, model.coefficients.toArray() * ratios, model.intercept
    )


def hash_ngrams(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hash buckets by size (row) and character position (column), and text offsets.

    Texts are lowercased and whitespace-normalized, then padded so that no n-gram crosses into the
    next text. The padding maps to bucket 0, which never has a weight.
    """
    max_size = max(NGRAM_SIZES)
    padded = [
        f" {' '.join(text.lower().split())}{' ' * max_size}"
        for text in texts.to_pylist()
    ]
    offsets = lengths_to_offsets([len(text) for text in padded])
    encoded = "".join([*padded, " " * max_size]).encode("utf-32-le")
    code_points = np.frombuffer(encoded, np.uint32).astype(np.uint64)

    ngrams = np.empty((len(NGRAM_SIZES), offsets[-1]), np.uint64)
    hashes = np.zeros(offsets[-1], np.uint64)
    for size, factor in enumerate(odd_constants(max_size), start=1):
        hashes += code_points[size - 1 : size - 1 - max_size]
        hashes *= factor
        if size in NGRAM_SIZES:
            np.right_shift(
                hashes,
                65 - num_buckets.bit_length(),
                out=ngrams[NGRAM_SIZES.index(size)],
            )
    ngrams[:, concat_ranges(offsets[1:] - max_size, np.full(len(padded), max_size))] = 0
    return ngrams.view(np.int64), offsets


def _length_norms(offsets: np.ndarray) -> np.ndarray:
    """Return a normalization factor per text; summed noise grows with the square root of length."""
    return np.sqrt(np.diff(offsets) / 1000 + 0.1)


def _group_ngrams_by_text(ngrams: np.ndarray, offsets: np.ndarray) -> Ragged:
    return Ragged(ngrams.T.astype(np.int32, order="C").ravel(), offsets * len(ngrams))


def _select_informative_buckets(
    examples: DataFrame, num_buckets: int, caution: float, least_ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets significantly more frequent in one class, and their log-count ratios.

    Each text's count is capped at 2 per bucket. Tasks compute partial counts, which are then
    summed and filtered in blocks of buckets.
    """

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, num_buckets), np.int32)
        for batch in split_batches(batches, "text"):
            unique, freqs = _group_ngrams_by_text(
                *hash_ngrams(batch["text"], num_buckets)
            ).tally()
            indices = unique.values + num_buckets * batch["label"].to_numpy().repeat(
                unique.counts()
            )
            np.add.at(
                counts.reshape(-1), indices, np.minimum(freqs, 2).astype(np.int32)
            )
        counts[:, 0] = 0
        totals = {"toxic": [counts[1].sum()], "all": [counts.sum()]}
        for block_id, block in enumerate(np.split(counts, _COUNT_BLOCKS, axis=1)):
            yield pa.record_batch(
                {"block": [block_id], "counts": [block.tobytes()]} | totals
            )

    def select_buckets(partials: pa.Table) -> pa.Table:
        counts = sum(
            np.frombuffer(partial.as_buffer(), np.int32)
            for partial in partials["counts"]
        )
        toxic_fraction = (
            partials["toxic"].to_numpy().sum() / partials["all"].to_numpy().sum()
        )
        ratios = _log_count_ratios(*counts.reshape(2, -1), toxic_fraction, caution)
        selected = np.flatnonzero(np.abs(ratios) > least_ratio)
        block_offset = partials["block"][0].as_py() * len(ratios)
        return pa.table({"bucket": block_offset + selected, "ratio": ratios[selected]})

    counts_df = examples.mapInArrow(
        count_buckets, "block long, counts binary, toxic long, all long"
    )
    selected_df = counts_df.groupBy("block").applyInArrow(
        select_buckets, "bucket long, ratio double"
    )
    result = selected_df.toArrow().sort_by("bucket")
    return result["bucket"].to_numpy(), result["ratio"].to_numpy()


def _log_count_ratios(
    clean: np.ndarray, toxic: np.ndarray, toxic_fraction: float, caution: float
) -> np.ndarray:
    """Compute log-count ratios, shrunk towards zero by `caution` standard errors.

    Smoothing is proportional to class size, so an unseen bucket gets a ratio of zero.
    """
    clean = clean + 2 * (1 - toxic_fraction)
    toxic = toxic + 2 * toxic_fraction
    ratios = np.log(toxic / toxic_fraction) - np.log(clean / (1 - toxic_fraction))
    std_errors = np.sqrt(1 / toxic + 1 / clean)
    return np.sign(ratios) * np.maximum(np.abs(ratios) - caution * std_errors, 0)


def _build_feature_vectors(
    examples: DataFrame,
    num_buckets: int,
    selected_buckets: np.ndarray,
    ratios: np.ndarray,
) -> DataFrame:
    """Return each example's `label` and sparse `features`: its scaled selected-bucket counts."""
    vector_fields = list(to_arrow_type(VectorUDT.sqlType()))

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_to_feature = np.full(num_buckets, -1, np.int32)
        bucket_to_feature[selected_buckets] = np.arange(len(selected_buckets))
        for batch in split_batches(batches, "text"):
            ngrams, offsets = hash_ngrams(batch["text"], num_buckets)
            features = _group_ngrams_by_text(bucket_to_feature.take(ngrams), offsets)
            valid = np.flatnonzero(features.values >= 0)
            unique, freqs = Ragged(
                features.values[valid], valid.searchsorted(features.bounds)
            ).tally()
            values = (
                freqs * ratios[unique.values] / _length_norms(offsets)[unique.owners()]
            )
            arrays = [
                pa.array(np.zeros(len(batch), np.int8)),
                pa.array(np.full(len(batch), len(selected_buckets), np.int32)),
                pa.ListArray.from_arrays(unique.bounds, unique.values),
                pa.ListArray.from_arrays(unique.bounds, values),
            ]
            arrays = [
                array.cast(field.type) for array, field in zip(arrays, vector_fields)
            ]
            vectors = pa.StructArray.from_arrays(arrays, fields=vector_fields)
            yield pa.record_batch({"label": batch["label"], "features": vectors})

    schema = StructType().add("label", IntegerType()).add("features", VectorUDT())
    return examples.mapInArrow(vectorize, schema)
