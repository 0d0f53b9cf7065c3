"""Predict a ticket's time to close from the features available when it is opened.

The model is a table with one coefficient (`effect`) on log seconds for every subject word, owner,
customer and other term in the training set, with no limit on the number of terms.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskloom.functions.text import words
from deskloom.functions.times import SECONDS_PER_HOUR
from deskloom.operators.ridge import fit_term_effects
from deskloom.plans.current import current_tickets
from deskloom.plans.learning.holdout import publish_with_metrics, with_split
from deskloom.sources.batch_table import publish
from deskloom.sources.workspace import materialize_with_metrics, scratch_scope

_CATEGORICAL_COLUMNS = ("priority", "channel", "ticket_owner", "customer")
# Intercept term, added to every ticket. Its coefficient is the training set's mean log seconds.
_BASE_TERM = "base:"


@scratch_scope()
def learn_close_time(
    tickets: DataFrame, folder: str, penalty: float = 10.0, tolerance: float = 0.02
) -> DataFrame:
    """Fit and save a ridge regression on log seconds, then apply it to every current ticket.

    Each term is regularized as if it had `penalty` additional tickets of average duration. If the
    training set is empty, every prediction is one hour.
    """
    current = current_tickets(
        tickets, "seconds", "ticket_name", "created", *_CATEGORICAL_COLUMNS
    )
    features = with_split(
        current.select("ticket_id", "seconds", new_ticket_terms()), "seconds"
    )
    examples, train_stats = materialize_with_metrics(
        features, mean=F.expr("avg(if(split_name = 'train', ln(seconds), null))")
    )
    intercept = (
        math.log(SECONDS_PER_HOUR)
        if train_stats["mean"] is None
        else train_stats["mean"]
    )
    training = examples.filter("split_name = 'train'").select(
        F.col("ticket_id").alias("row"),
        "terms",
        (F.log("seconds") - intercept).alias("value"),
    )
    intercept_row = tickets.sparkSession.range(0, 1, 1, 1).select(
        F.lit(_BASE_TERM), F.lit(intercept)
    )
    model = publish(
        fit_term_effects(training, penalty, tolerance).union(intercept_row),
        f"{folder}/model",
    )
    predictions = predict_seconds(examples, model).selectExpr(
        "ticket_id", "split_name", "seconds AS ttc_seconds", "predicted_seconds"
    )
    error = F.expr("avg(abs(ln(predicted_seconds / ttc_seconds)))")
    return publish_with_metrics(predictions, folder, mean_log_error=error)


def new_ticket_terms() -> Column:
    """Return a new ticket's feature `terms`: subject words, categories, weekday and hour."""
    features = {name: F.col(name) for name in _CATEGORICAL_COLUMNS}
    features |= {"weekday": F.weekday(F.to_date("created")), "hour": F.hour("created")}
    category_terms = [
        F.concat_ws("=", F.lit(f"{name}:"), value) for name, value in features.items()
    ]
    return F.concat(
        F.array_distinct(words("ticket_name")), F.array(*category_terms)
    ).alias("terms")


def predict_seconds(features: DataFrame, model: DataFrame) -> DataFrame:
    """Replace `terms` with `predicted_seconds` (rounded, minimum 1). Rows must be distinct."""
    group_cols = [name for name in features.columns if name != "terms"]
    exploded = features.select(
        *group_cols, F.explode(F.array_append("terms", _BASE_TERM)).alias("term")
    )
    seconds = F.greatest(F.rint(F.exp(F.sum("effect"))), F.lit(1.0))
    return (
        exploded.join(model, "term")
        .groupBy(*group_cols)
        .agg(seconds.alias("predicted_seconds"))
    )
