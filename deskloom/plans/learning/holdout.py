"""Train/test split and holdout metrics shared by the training jobs."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskloom.sources.batch_table import publish

log = logging.getLogger(__name__)

# Labelled tickets whose id is a multiple of this are held out of training.
HOLDOUT_MODULUS = 5


def with_split(examples: DataFrame, label_col: str) -> DataFrame:
    """Add `split_name`, derived from the id so a ticket never moves between train and test."""
    split = (
        F.when(F.isnull(label_col), "unlabelled")
        .when(F.col("ticket_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return examples.withColumn("split_name", split)


def publish_with_metrics(
    predictions: DataFrame, folder: str, **metrics: Column
) -> DataFrame:
    """Write `predictions`, then write the test set metrics to `test_figures` and log them."""
    published = publish(predictions, f"{folder}/predictions")
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    test_metrics = published.filter("split_name = 'test'").agg(
        F.count("*").alias("test_rows"), *metric_cols
    )
    log.info(
        "test figures: %s",
        publish(test_metrics, f"{folder}/test_figures").first().asDict(),
    )
    return published
