"""Score text quality with regularised quadratic discriminant analysis (Friedman, JASA 1989).

High-quality texts have similar statistics, while low-quality texts deviate in many directions.
Fitting one Gaussian per class, each with its own covariance, gives a closed decision boundary
around the high-quality class.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskloom.llm.arrays import to_byte_buffer, to_list_array, logistic, text_slices
from deskloom.llm.corpus import WHITESPACE, text_or_empty
from deskloom.llm.shingles import Ragged, hash_shingles, hash_words

STATISTICS = (
    "words",
    "word_length",
    "word_length_spread",
    "words_per_line",
    "capitals",
    "digits",
    "stops",
    "symbols",
    "short_words",
    "distinct_words",
    "commonest_word",
    "repeated_triples",
)

# Character classes to count. Other bytes, such as lowercase, whitespace and non-ASCII, are not.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:?",
    "!#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
)


@dataclass(frozen=True)
class Gaussian:
    """A class distribution: mean, inverse Cholesky factor of the covariance, and log weight."""

    mean: np.ndarray
    whitener: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        """Build a Gaussian, factorising the covariance once for reuse during scoring."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Compute log(prior * density), up to a constant, from the Mahalanobis distance."""
        whitened = np.einsum("ij,nj->ni", self.whitener, features - self.mean)
        return self.log_weight - np.square(whitened).sum(axis=1) / 2


@dataclass(frozen=True)
class QualityModel:
    """Class-conditional distributions of `STATISTICS` for low- and high-quality documents."""

    poor: Gaussian
    good: Gaussian

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the high-quality class for each feature row."""
        return logistic(
            self.good.log_density(features) - self.poor.log_density(features)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability of high quality, to the output of `add_text_statistics`."""

        @F.arrow_udf("double")
        def predict_probability(statistics: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(_to_feature_matrix(statistics)))

        return docs.withColumn("score", predict_probability("statistics"))


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add `statistics`, the transformed `STATISTICS` of each full text. All values are finite."""

    @F.arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return to_list_array(
            np.vstack([text_statistics(texts[chunk]) for chunk in text_slices(texts)])
        )

    return docs.withColumn("statistics", compute_statistics(text_or_empty()))


def fit_quality(
    examples: DataFrame, label: Column, pooling: float = 0.05, shrinkage: float = 0.05
) -> QualityModel:
    """Fit a model on the `statistics` of all rows whose `label` is 0 (low quality) or 1 (high).

    Each class covariance is blended with the pooled covariance by `pooling`, then shrunk towards
    the pooled diagonal by `shrinkage`. Tasks emit only fixed-size partial sums. A class with no
    examples uses the other class's distribution, so every score equals the smoothed fraction of
    high-quality examples. With no examples at all, every score is 0.5.
    """
    moments = _compute_class_moments(
        examples.select("statistics", label.alias("label"))
    )
    counts = moments[:, 0, 0].copy()
    moments[counts == 0] = moments.sum(axis=0)
    averages = moments / np.maximum(moments[:, :1, :1], 1)
    means = averages[:, 0, 1:]
    covariances = averages[:, 1:, 1:] - means[:, :, None] * means[:, None, :]

    priors = (counts + 1) / (counts.sum() + 2)
    pooled = np.tensordot(priors, covariances, 1)
    blended = (1 - pooling) * covariances + pooling * pooled
    shrunk = (1 - shrinkage) * blended + np.diag(shrinkage * pooled.diagonal() + 1e-6)
    return QualityModel(*map(Gaussian.of, means, shrunk, priors))


def _compute_class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer product of `[1, *statistics]` with itself over the rows of each class."""
    shape = (2, len(STATISTICS) + 1, len(STATISTICS) + 1)

    def sum_partition_moments(batches):
        sums = np.zeros(shape)
        for batch in batches:
            features = np.insert(
                _to_feature_matrix(batch["statistics"]), 0, 1.0, axis=1
            )
            labels = batch["label"].to_numpy()
            sums += [
                np.einsum("ni,nj->ij", *[features[labels == label]] * 2)
                for label in (0, 1)
            ]
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = examples.filter("label IN (0, 1)").mapInArrow(
        sum_partition_moments, "cell long, value double"
    )
    moments = np.zeros(shape)
    for cell, value in partial_sums.groupBy("cell").sum("value").collect():
        moments.flat[cell] = value
    return moments


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute `STATISTICS` per text, applying log1p to sizes and arcsine square root to ratios.

    Both transforms stabilise the variance, making the features a better fit for a Gaussian.
    """
    num_texts = len(texts)
    text_bytes = Ragged(*to_byte_buffer(texts))
    byte_counts = np.bincount(
        text_bytes.owners() * 256 + text_bytes.values, minlength=num_texts * 256
    ).reshape(-1, 256)
    *char_class_counts, newline_counts = (
        byte_counts[:, list(chars.encode())].sum(axis=1) for chars in _CHARACTER_CLASSES
    )

    words, lengths = hash_words(pc.ascii_lower(texts), WHITESPACE)
    text_indices = words.owners()
    num_words = np.maximum(words.counts(), 1)
    mean_length, mean_squared_length, short_word_ratio = (
        np.bincount(text_indices, weights, num_texts) / num_words
        for weights in (lengths, lengths**2, lengths < 4)
    )
    vocabulary, frequencies = words.tally()
    max_frequency = np.zeros(num_texts, np.int64)
    np.maximum.at(max_frequency, vocabulary.owners(), frequencies)
    trigrams = hash_shingles(words, 3)
    num_duplicate_trigrams = trigrams.counts() - trigrams.tally()[0].counts()

    length_std = np.sqrt(np.maximum(mean_squared_length - mean_length**2, 0))
    sizes = [
        words.counts(),
        mean_length,
        length_std,
        words.counts() / (newline_counts + 1),
    ]
    ratios = [
        *(counts / np.maximum(text_bytes.counts(), 1) for counts in char_class_counts),
        short_word_ratio,
        vocabulary.counts() / num_words,
        max_frequency / num_words,
        num_duplicate_trigrams / np.maximum(trigrams.counts(), 1),
    ]
    return np.column_stack([*np.log1p(sizes), *np.arcsin(np.sqrt(ratios))])
