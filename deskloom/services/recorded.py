"""A text service that replays recorded responses from a table."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskloom.operators.lookup import prefilter_by_keys
from deskloom.services.base import ModelSettings, TextService
from deskloom.sources.workspace import materialize


@dataclass(frozen=True)
class RecordedService(TextService):
    """Replays `attempt` n for a key's n-th request, which succeeds only if `outcome` is `ok`.

    There is no latency or backoff, so a replay takes one aggregation of the recorded responses and
    one join, regardless of the number of output batches.
    """

    replies: DataFrame

    def ask(
        self, prompts: DataFrame, key: str, instructions: str, settings: ModelSettings
    ) -> DataFrame:
        if "_success" not in prompts.columns:
            prompts = self._with_recording(prompts, key, settings)
        request_count = F.coalesce("_success", F.lit(settings.max_attempts))
        rate_limited_attempts = F.filter(
            "_limited", lambda attempt: attempt <= request_count
        )
        answer_cols = {
            "answered": F.isnotnull("_success"),
            "requests": request_count,
            "rate_limited": F.zeroifnull(F.array_size(rate_limited_attempts)),
        }
        return prompts.withColumns(answer_cols).drop("prompt", "_success", "_limited")

    def batches_at_once(self, spark: SparkSession) -> int:
        """Use all cores: a batch is about one task, and replays have no API cost or rate limit."""
        return spark.sparkContext.defaultParallelism

    def in_batches(
        self,
        rows: DataFrame,
        count: int,
        key: str,
        settings: ModelSettings,
        together: Sequence[str] = (),
    ) -> Iterator[DataFrame]:
        joined_df = self._with_recording(rows, key, settings)
        return super().in_batches(joined_df, count, key, settings, together)

    def narrowed(self, keys: DataFrame, count: int) -> "RecordedService":
        return RecordedService(prefilter_by_keys(self.replies, keys, count))

    def settled(self) -> "RecordedService":
        return RecordedService(materialize(self.replies))

    def continued(self, keys: DataFrame) -> "RecordedService":
        matched_df = self.replies.join(
            keys, [name for name in keys.columns if name != "spent"]
        )
        return RecordedService(
            matched_df.withColumn("attempt", F.expr("attempt - spent")).drop("spent")
        )

    def _with_recording(
        self, rows: DataFrame, key: str, settings: ModelSettings
    ) -> DataFrame:
        attempt = F.col("attempt")
        outcome = F.col("outcome")
        successful_attempt = F.when(outcome == "ok", attempt)
        summary_df = (
            self.replies.filter(attempt.between(1, settings.max_attempts))
            .groupBy(key)
            .agg(
                F.min(successful_attempt).alias("_success"),
                F.min_by("reply_text", successful_attempt).alias("reply_text"),
                F.collect_set(F.when(outcome == "rate_limited", attempt)).alias(
                    "_limited"
                ),
            )
        )
        return rows.join(summary_df, key, "left")
