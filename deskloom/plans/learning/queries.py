"""Entry points that run the machine learning jobs on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from deskloom.plans.learning import classifiers
from deskloom.plans.learning.close_time import learn_close_time
from deskloom.plans.learning.themes import find_themes
from deskloom.sources.tables import read_table, read_tables
from deskloom.sources.workspace import output_folder


def learned_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the customer's sentiment from the transcript."""
    return _train_classifier(spark, data_dir, classifiers.SENTIMENT, output)


def learned_feature_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict from transcript and subject whether a ticket is a feature request."""
    return _train_classifier(spark, data_dir, classifiers.FEATURE_REQUEST, output)


def learned_product_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the product quality score from transcript and subject."""
    return _train_classifier(spark, data_dir, classifiers.QUALITY, output)


def learned_client_experience(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the client experience score from the transcript and the time to close."""
    return _train_classifier(spark, data_dir, classifiers.EXPERIENCE, output)


def learned_close_time(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict how long each ticket takes to close."""
    tickets = read_table(spark, data_dir, "tickets")
    return learn_close_time(tickets, output_folder(spark, "close-time-model", output))


def feature_request_themes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster feature requests into themes, ranked by descending request count."""
    results = read_table(spark, data_dir, "ticket_results")
    return find_themes(results, output_folder(spark, "request-themes", output))


def _train_classifier(
    spark: SparkSession, data_dir: str, target: classifiers.Target, output: str | None
) -> DataFrame:
    tickets, results = read_tables(spark, data_dir, "tickets", "ticket_results")
    return classifiers.learn(
        tickets, results, target, output_folder(spark, "classifier", output)
    )
