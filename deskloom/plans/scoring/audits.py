"""Summaries and data quality checks for stored results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskloom.functions.scores import FLAG, VALID_SCORES, is_flagged, valid_score
from deskloom.functions.text import is_non_empty, trim_whitespace
from deskloom.operators.ordering import number_rows
from deskloom.plans.current import current_results, current_tickets
from deskloom.services.base import OK
from deskloom.sources.tables import TICKET_SNAPSHOT_COLUMNS
from deskloom.sources.workspace import materialize_with_metrics

# A model can return any text as a score, so cardinality is unbounded. This is the maximum number
# of distinct values to rank in a single task.
FEW_SCORE_TEXTS = 100_000


def summarize_run(results: DataFrame) -> DataFrame:
    """Count flagged results and occurrences of each score value, with the result `total`."""

    def build_count_struct(
        measure: str, score: Column, tickets: Column, results: Column
    ) -> Column:
        fields = {
            "score": score,
            "tickets": tickets.cast("long"),
            "results": results.cast("long"),
        }
        return F.struct(
            F.lit(measure).alias("measure"), *[fields[n].alias(n) for n in fields]
        )

    flagged_label = F.lit("flagged")
    zero = F.lit(0)
    one = F.lit(1)
    count_structs = [
        build_count_struct(name, F.col(name), one, zero) for name in VALID_SCORES
    ]
    count_structs.append(build_count_struct(FLAG, flagged_label, is_flagged(FLAG), one))
    zero_count_row = F.inline(
        F.array(build_count_struct(FLAG, flagged_label, zero, zero))
    )
    counts = (
        results.select(F.inline(F.array(*count_structs)))
        .filter(is_non_empty("score"))
        .unionByName(
            results.sparkSession.range(0, 1, numPartitions=1).select(zero_count_row)
        )
        .groupBy("measure", "score")
        .agg(F.sum("tickets").alias("tickets"), F.sum("results").alias("results"))
    )
    counts, metrics = materialize_with_metrics(
        counts, texts=F.count("*"), total=F.sum("results")
    )
    sort_columns = [F.desc("tickets"), "score"]
    if metrics["texts"] <= FEW_SCORE_TEXTS:
        rank = F.row_number().over(Window.partitionBy("measure").orderBy(*sort_columns))
        ranked = counts.withColumn("place", rank)
    else:
        ranked = number_rows(counts, sort_columns, "place", ["measure"])
    total = F.lit(metrics["total"]).cast("long").alias("total")
    return ranked.select(
        "measure", "score", "tickets", F.col("place").cast("int"), total
    )


def find_invalid_scores(results: DataFrame) -> DataFrame:
    """List invalid score values in the current results, with suggested corrections."""

    def check_score(name: str) -> Column:
        score = F.col(name)
        normalized = F.lower(trim_whitespace(score))
        suggestions = [
            F.when(normalized == value.lower(), value) for value in VALID_SCORES[name]
        ]
        return F.struct(
            F.lit(name).alias("score_column"),
            F.when(~score.isin(*VALID_SCORES[name]), score).alias("found"),
            F.coalesce(*suggestions).alias("suggestion"),
        )

    score_checks = F.inline(F.array(*map(check_score, VALID_SCORES)))
    return (
        current_results(results, *VALID_SCORES)
        .select("saved_at", score_checks)
        .dropna(subset="found")
        .groupBy("score_column", "found", "suggestion")
        .agg(
            F.count("*").alias("tickets"),
            F.min("saved_at").alias("first_saved_at"),
            F.max("saved_at").alias("last_saved_at"),
        )
        .select(
            "score_column",
            "found",
            "tickets",
            "first_saved_at",
            "last_saved_at",
            "suggestion",
        )
    )


def find_stale_results(tickets: DataFrame, results: DataFrame) -> DataFrame:
    """Find classified results whose ticket has since `changed` or is missing (`orphan`)."""
    snapshots = current_results(
        results, "classified", F.struct(*TICKET_SNAPSHOT_COLUMNS).alias("then")
    )
    latest_tickets = current_tickets(
        tickets, F.struct(*TICKET_SNAPSHOT_COLUMNS).alias("now")
    )
    is_orphan = F.isnull("exported_at")
    changed_columns = [
        F.when(~is_orphan & ~F.equal_null(f"then.{name}", f"now.{name}"), name)
        for name in TICKET_SNAPSHOT_COLUMNS
    ]
    return (
        snapshots.filter("classified")
        .join(latest_tickets, "ticket_id", "left")
        .filter(~F.equal_null("then", "now"))
        .select(
            "ticket_id",
            F.when(is_orphan, "orphan").otherwise("changed").alias("state"),
            F.array_compact(F.array(*changed_columns)).alias("changed_columns"),
            "saved_at",
            "exported_at",
        )
    )


def agreement(stored: DataFrame, rescored: DataFrame) -> DataFrame:
    """Compute a confusion matrix and agreement rate between stored and new scores.

    Only tickets with a parseable new reply are counted. Invalid values are mapped to `other`,
    which never counts as agreement.
    """

    def select_scores(df: DataFrame, alias: str, *columns: str) -> DataFrame:
        scores = [
            F.coalesce(valid_score(F.col(n), n), F.lit("other")) for n in VALID_SCORES
        ]
        return df.select("ticket_id", F.array(*scores).alias(alias), *columns)

    group_columns = ["score_column", "stored_score", "fresh_score"]
    counts = (
        select_scores(stored, "stored_score")
        .join(select_scores(rescored, "fresh_score", "status"), "ticket_id")
        .withColumn("score_column", F.lit(list(VALID_SCORES)))
        .select("status", F.inline(F.arrays_zip(*group_columns)))
        .groupBy(*group_columns)
        .agg(F.count_if(F.col("status") == OK).alias("tickets"))
        .filter("tickets > 0")
    )
    window = Window.partitionBy("score_column")
    match_count = F.expr(
        "if(stored_score = fresh_score AND stored_score <> 'other', tickets, 0)"
    )
    return counts.withColumn(
        "agreement", F.sum(match_count).over(window) / F.sum("tickets").over(window)
    )
