"""Streaming jobs that monitor the scoring pipeline.

Both are stateful aggregations. Their sinks upsert whole rows by key, which is idempotent. A
replayed micro-batch must not be skipped, because Spark commits the state only when it is executed.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskloom.functions.scores import EXPERIENCE
from deskloom.functions.text import has_text
from deskloom.functions.times import interval_literal
from deskloom.streaming.job import StreamJob


class ErrorWindows(StreamJob):
    """Tracks each model's request failure rate in one-hour windows that slide every 15 minutes."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.windows = self.keyed_table(
            "windows",
            "window_start timestamp_ntz, model_name string, requests bigint, failed bigint, "
            "failure_share double",
            *("window_start", "model_name"),
        )

    def prepare(self, replies: DataFrame) -> DataFrame:
        failed = F.expr("outcome <> 'ok' AS failed")
        requests = replies.select(
            "ticket_id", "attempt", "requested_at", "model_name", failed
        )
        return (
            requests.dropDuplicates(["ticket_id", "attempt"])
            .groupBy(F.window("requested_at", "1 hour", "15 minutes"), "model_name")
            .agg(F.count("*").alias("requests"), F.count_if("failed").alias("failed"))
            .selectExpr(
                "window.start AS window_start", "model_name", "requests", "failed"
            )
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.windows.append(
            batch_df.withColumn("failure_share", F.expr("failed / requests"))
        )

    def result(self) -> DataFrame:
        return self.windows.read()


class UnscoredTickets(StreamJob):
    """Tracks tickets that were not classified within `allowed` of first having a transcript.

    Only the earliest timestamp in each stream matters, so a union and aggregation replace a
    stream-stream join. The state is two timestamps per ticket, regardless of arrival order.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, allowed: timedelta = timedelta(hours=24)
    ):
        super().__init__(spark, folder)
        self.allowed = allowed
        schema = "ticket_id bigint, ready_at timestamp_ntz, classified_at timestamp_ntz"
        self.times = self.keyed_table("times", schema, "ticket_id")

    def prepare(self, tickets: DataFrame, results: DataFrame) -> DataFrame:
        ready = tickets.filter(has_text("query_transcript")).select(
            "ticket_id", "exported_at"
        )
        classified = results.filter(has_text(EXPERIENCE)).select(
            "ticket_id", "saved_at"
        )
        ticket_events = ready.unionByName(classified, allowMissingColumns=True)
        return ticket_events.groupBy("ticket_id").agg(
            F.min("exported_at").alias("ready_at"),
            F.min("saved_at").alias("classified_at"),
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.times.append(batch_df)

    def result(self) -> DataFrame:
        within_sla = F.col("classified_at") <= F.col("ready_at") + interval_literal(
            self.allowed
        )
        return self.times.read().filter(
            F.isnotnull("ready_at") & ~within_sla.eqNullSafe(True)
        )
