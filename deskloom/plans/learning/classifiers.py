"""Classifiers that predict the stored scores from a ticket's text.

Text is tokenized and hashed once, during the scan, so only the term hashes are shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskloom.functions import scores
from deskloom.functions.text import has_text, tokens
from deskloom.functions.times import duration_seconds
from deskloom.operators.naive_bayes import (
    HASH_BUCKETS,
    classify,
    count_terms,
    hash_terms,
)
from deskloom.plans.current import current_results, scorable_tickets
from deskloom.plans.learning.holdout import publish_with_metrics, with_split
from deskloom.sources.batch_table import publish, published_folder
from deskloom.sources.workspace import materialize, scratch_scope

# Words in a sentence are correlated, so their evidence is counted several times. The speed
# feature occurs only once, so it is repeated this many times to carry comparable weight.
_SPEED_FEATURE_WEIGHT = 4


@dataclass(frozen=True)
class Target:
    """A prediction target: its classes, its label, and any features besides the transcript."""

    classes: tuple[str, ...]
    label: Callable[[], Column]
    further_terms: tuple[Callable[[int], Column], ...] = ()
    label_type: str = "string"

    def terms(self, buckets: int) -> Column:
        """Return a ticket's `terms`, hashed into the given number of buckets."""
        transcript_terms = hash_terms(tokens("query_transcript"), "transcript", buckets)
        extra_terms = [build_terms(buckets) for build_terms in self.further_terms]
        return F.concat(transcript_terms, *extra_terms).alias("terms")


def _subject_terms(buckets: int) -> Column:
    return hash_terms(tokens("ticket_name"), "subject", buckets)


def _speed_terms(buckets: int) -> Column:
    duration_bin = hash_terms(
        F.array(F.floor(F.log2(duration_seconds("ttc")))), "speed", buckets
    )
    return F.flatten(F.array_repeat(duration_bin, _SPEED_FEATURE_WEIGHT))


def _score_target(score: str, *term_builders: Callable[[int], Column]) -> Target:
    classes = scores.VALID_SCORES[score]
    return Target(
        classes, lambda: scores.valid_score(F.col(score), score), term_builders
    )


SENTIMENT = _score_target(scores.SENTIMENT)
QUALITY = _score_target(scores.QUALITY, _subject_terms)
EXPERIENCE = _score_target(scores.EXPERIENCE, _speed_terms)
FEATURE_REQUEST = Target(
    ("false", "true"),
    lambda: F.when(has_text(scores.EXPERIENCE), scores.is_flagged(scores.FLAG)),
    (_subject_terms,),
    "boolean",
)
TARGETS = {
    "sentiment": SENTIMENT,
    "product-quality": QUALITY,
    "client-experience": EXPERIENCE,
    "feature-requests": FEATURE_REQUEST,
}


@scratch_scope()
def learn(
    tickets: DataFrame,
    results: DataFrame,
    target: Target,
    folder: str,
    buckets: int = HASH_BUCKETS,
) -> DataFrame:
    """Fit and save a classifier, then predict a label for every ticket with a transcript.

    Terms are hashed into `buckets` buckets, which should be several times the vocabulary size.
    """
    labels = current_results(results, target.label().alias("label"))
    labelled = scorable_tickets(tickets, target.terms(buckets)).join(
        labels, "ticket_id", "left"
    )
    examples = materialize(
        with_split(labelled, "label").select(
            "ticket_id", "split_name", "label", "terms"
        )
    )
    term_counts = count_terms(examples.filter("split_name = 'train'"), target.classes)
    model = publish(
        term_counts.withColumn("buckets", F.lit(buckets)), f"{folder}/model"
    )
    predicted_labels = _with_predictions(examples, target, model)
    predictions = examples.drop("terms").join(predicted_labels, "ticket_id")
    return publish_with_metrics(predictions, folder, **_evaluation_metrics(target))


def predict(tickets: DataFrame, target: Target, folder: str) -> DataFrame:
    """Return `predicted` for each ticket with a transcript, using the latest model in `folder`."""
    spark = tickets.sparkSession
    model = spark.read.parquet(published_folder(spark, f"{folder}/model"))
    [buckets] = model.select("buckets").first() or [HASH_BUCKETS]
    return _with_predictions(
        scorable_tickets(tickets, target.terms(buckets)), target, model
    )


def _with_predictions(
    features: DataFrame, target: Target, model: DataFrame
) -> DataFrame:
    classified = classify(features, "ticket_id", model.drop("buckets"))
    return classified.withColumn(
        "predicted", F.col("predicted").cast(target.label_type)
    )


def _evaluation_metrics(target: Target) -> dict[str, Column]:
    label, predicted = (F.col(name).cast("string") for name in ("label", "predicted"))
    support = {
        class_name: F.count_if(label == class_name) for class_name in target.classes
    }
    metrics = {
        "accuracy": F.try_divide(F.count_if(label == predicted), F.count("*")),
        "majority_share": F.try_divide(F.greatest(*support.values()), F.count("*")),
    }
    for class_name in target.classes:
        true_positives = F.count_if((label == class_name) & (predicted == class_name))
        f1 = F.try_divide(
            2 * true_positives,
            support[class_name] + F.count_if(predicted == class_name),
        )
        metrics[f"f1_{class_name.lower()}"] = f1
    return metrics
