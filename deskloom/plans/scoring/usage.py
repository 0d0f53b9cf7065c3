"""Usage metrics for the text service: request attempts, wait times and failures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskloom.functions.json_text import parse_reply_object, without_fences
from deskloom.functions.scores import FLAG
from deskloom.functions.text import trim_whitespace
from deskloom.plans.current import current_results, current_tickets
from deskloom.services.base import ModelSettings
from deskloom.services.recorded import RecordedService


def summarize_retries(
    responses: DataFrame, settings: ModelSettings, *columns: str
) -> DataFrame:
    """Return each ticket's request counts by outcome and its total backoff in seconds."""
    failures = F.col("requests") - F.col("answered").cast("int")
    wait_seconds = F.ceil(settings.backoff_seconds * failures * (failures + 1) / 2)
    return responses.select(
        "ticket_id",
        "requests",
        "rate_limited",
        (failures - F.col("rate_limited")).alias("other_failures"),
        "answered",
        wait_seconds.cast("int").alias("wait_seconds"),
        *columns,
    )


def forecast_run(
    tickets: DataFrame,
    results: DataFrame,
    replies: DataFrame,
    requests_per_minute: float,
    in_flight: int,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Estimate a resumed run's request count and duration for each model from its history.

    Failures occur in bursts, so history is replayed per ticket instead of using a failure rate.
    A ticket is attributed to the model of its lowest recorded attempt, and a missing attempt counts
    as a failure. Duration is set by the tighter of two limits: the request rate, or the concurrency
    limit of `in_flight` tickets awaiting a response or a retry.
    """
    transcript_lengths = current_tickets(
        tickets, F.length(trim_whitespace("query_transcript")).alias("chars")
    )
    classified = current_results(results, "classified").filter("classified")
    pending = transcript_lengths.filter("chars > 0").join(
        classified, "ticket_id", "left_anti"
    )
    pending_count, total_chars = pending.agg(
        F.count("*"), F.zeroifnull(F.sum("chars"))
    ).first()

    ticket_models = replies.groupBy("ticket_id").agg(
        F.min_by("model_name", "attempt").alias("model_name")
    )
    responses = RecordedService(replies).ask(ticket_models, "ticket_id", "", settings)
    attempts = replies.filter(F.col("attempt").between(1, settings.max_attempts))
    timings = attempts.groupBy("ticket_id").agg(
        F.collect_set(
            F.struct("attempt", F.zeroifnull("latency_ms").alias("ms"))
        ).alias("timings")
    )
    history = summarize_retries(responses, settings, "model_name").join(
        timings, "ticket_id", "left"
    )
    latency_ms = F.expr(
        "aggregate(timings, 0L, (ms, t) -> ms + if(t.attempt <= requests, t.ms, 0))"
    )
    serial_minutes = (
        F.avg(F.zeroifnull(latency_ms) / 1000 + F.col("wait_seconds"))
        / 60
        * pending_count
    )
    expected_requests = F.avg("requests") * pending_count
    expected_minutes = F.greatest(
        expected_requests / requests_per_minute, serial_minutes / in_flight
    )
    return history.groupBy("model_name").agg(
        F.count("*").alias("past_tickets"),
        F.avg(F.col("answered").cast("int")).alias("answered_share"),
        F.lit(pending_count).cast("long").alias("pending_tickets"),
        F.lit(total_chars).cast("long").alias("transcript_chars"),
        expected_requests.alias("expected_requests"),
        expected_minutes.alias("expected_minutes"),
    )


def daily_usage(replies: DataFrame) -> DataFrame:
    """Aggregate requests, failures, parse errors and latency by day and model.

    Reply metrics are computed during the scan to avoid shuffling the reply text.
    """
    is_ok = F.col("outcome") == "ok"
    is_rate_limited = F.col("outcome") == "rate_limited"
    cleaned = replies.withColumn("cleaned", without_fences("reply_text"))
    requests = cleaned.select(
        "ticket_id",
        "attempt",
        F.to_date("requested_at").alias("request_date"),
        "model_name",
        is_rate_limited.alias("limited"),
        (~is_ok & ~is_rate_limited).alias("failed"),
        (is_ok & parse_reply_object(F.col("cleaned"), [FLAG]).isNull()).alias(
            "unreadable"
        ),
        F.when(is_ok, F.length("reply_text")).alias("chars"),
        F.when(is_ok, F.col("latency_ms")).alias("latency_ms"),
    ).distinct()
    return requests.groupBy("request_date", "model_name").agg(
        F.count("*").alias("requests"),
        F.count_distinct("ticket_id").alias("tickets"),
        F.count_if("limited").alias("rate_limited"),
        F.count_if("failed").alias("other_failures"),
        F.count_if("unreadable").alias("parse_errors"),
        F.zeroifnull(F.sum("chars")).alias("reply_chars"),
        F.avg("latency_ms").alias("avg_latency_ms"),
    )
