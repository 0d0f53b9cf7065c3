"""Naive Bayes over hashed terms, with one aggregation to train and one join to predict.

The model is a table of integer counts, so it does not depend on how the input is partitioned.
MLlib's estimator smooths all hash buckets uniformly, so unseen words favour the rarest class.
Here smoothing is proportional to class size, and unseen words do not affect the prediction.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A model has at most one row per hash bucket, so it can be broadcast regardless of input size.
HASH_BUCKETS = 1 << 20

# This term is added to every row, so its counts are the class sizes.
_BIAS_TERM = -1
# Pseudocount added to every term, split across classes in proportion to their size.
_SMOOTHING = 4.0
# Weights are summed as integer multiples of this unit, so summation order cannot affect ties.
_WEIGHT_UNIT = 1e-6


def hash_terms(
    terms: Column, namespace: str, num_buckets: int = HASH_BUCKETS
) -> Column:
    """Hash terms to distinct bucket IDs; the same word in two namespaces counts as two terms."""
    seed = F.hash(F.lit(namespace))
    return F.array_distinct(
        F.transform(terms, lambda t: F.pmod(F.hash(seed, t), num_buckets))
    )


def count_terms(examples: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Train a model from `terms` and `label`: one row per `term`, with a count column per class."""
    label = F.col("label").cast("string")
    class_index = F.array_position(F.lit(list(classes)), label).alias("position")
    counts = [
        F.count_if(F.col("position") == i).alias(name)
        for i, name in enumerate(classes, 1)
    ]
    occurrences = examples.select(class_index, "terms").select(
        "position", _explode_terms()
    )
    return occurrences.groupBy("term").agg(*counts)


def classify(df: DataFrame, key: str, model: DataFrame) -> DataFrame:
    """Classify each row by its `terms`, returning its unique `key` and the `predicted` class."""
    classes = [name for name in model.columns if name != "term"]
    scores = F.array(*[F.zeroifnull(F.sum(name)) for name in classes])
    best_index = F.array_position(scores, F.array_max(scores)).cast("int")
    return (
        df.select(key, _explode_terms())
        .join(F.broadcast(_compute_log_weights(model, classes)), "term", "left")
        .groupBy(key)
        .agg(F.element_at(F.lit(classes), best_index).alias("predicted"))
    )


def _explode_terms() -> Column:
    return F.explode(F.array_append("terms", _BIAS_TERM)).alias("term")


def _compute_log_weights(model: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Compute each term's smoothed log weight per class, in multiples of `_WEIGHT_UNIT`."""
    is_word = F.col("term") != _BIAS_TERM
    totals = (
        model.filter(is_word)
        .agg(*[F.zeroifnull(F.sum(name)) + 1 for name in classes])
        .first()
    )

    def log_weight(name: str, class_fraction: float) -> Column:
        odds = (
            F.when(is_word, F.col(name) / class_fraction).otherwise(F.col(name))
            + _SMOOTHING
        )
        return F.floor(F.log(odds) / _WEIGHT_UNIT).alias(name)

    return model.select(
        "term", *[log_weight(name, n / sum(totals)) for name, n in zip(classes, totals)]
    )
