"""Tables maintained incrementally from a stream of saved results."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskloom.functions.scores import SENTIMENT, SENTIMENT_VALUES, sentiment_label
from deskloom.functions.times import epoch_micros
from deskloom.operators.latest import stream_value_changes
from deskloom.operators.lookup import key_pruning_predicate
from deskloom.plans.current import current_results, resolve_derived_columns
from deskloom.plans.dashboard.figures import COUNT_METRICS
from deskloom.plans.dashboard.rankings import sentiment_points
from deskloom.sources.batch_table import BatchTable
from deskloom.sources.tables import SCHEMAS
from deskloom.sources.workspace import materialize
from deskloom.streaming.job import StreamJob


class LatestResults(StreamJob):
    """Maintains the latest result for each ticket.

    The table resolves each key to the row with the greatest `saved_at`, so micro-batches are
    written without reading existing data, and stale or duplicate rows have no effect.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = SCHEMAS["ticket_results"]
        self.results = self.keyed_table(
            "results", schema, "ticket_id", version="saved_at"
        )

    def prepare(self, results: DataFrame) -> DataFrame:
        return results

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.results.append(current_results(batch_df), label)

    def result(self) -> DataFrame:
        return self.results.read()


class CurrentResultCounts(StreamJob):
    """Maintains counts per group, retracting a ticket's old result when a newer one arrives.

    Spark's state store holds each ticket's current contribution. A micro-batch produces count
    deltas, and only the affected groups are read and written.
    """

    def __init__(
        self, spark: SparkSession, folder: str, group_schema: str, count_cols: list[str]
    ):
        super().__init__(spark, folder)
        self.group = group_schema.split()[0]
        self.counts = ["tickets", *count_cols]
        schema = ", ".join([group_schema, *[f"{name} bigint" for name in self.counts]])
        path = f"{folder}/totals"
        self.totals = BatchTable(
            spark, path, schema, [self.group], sorted_by=self.group
        )

    @abstractmethod
    def share(self) -> tuple[Column, list[Column]]:
        """Return the grouping key (null to exclude a result) and a predicate for each metric."""

    def prepare(self, results: DataFrame) -> DataFrame:
        group_key, conditions = self.share()
        flags = [
            c.cast("long").alias(n)
            for n, c in zip(self.counts, [F.lit(True), *conditions])
        ]
        contribution = F.struct(group_key.alias(self.group), *flags)
        updates = results.select(
            "ticket_id", epoch_micros(F.col("saved_at")), F.to_json(contribution)
        )
        return stream_value_changes(updates.toDF("id", "version", "value"))

    def apply(self, batch_df: DataFrame, label: str) -> None:
        changes = batch_df.withColumn("share", F.from_json("value", self.totals.schema))
        delta_exprs = [f"share.{name} * change AS {name}" for name in self.counts]
        deltas = changes.selectExpr(f"share.{self.group}", *delta_exprs).dropna(
            subset=self.group
        )
        # Always execute the micro-batch to commit its state, even if the totals already include it.
        deltas = materialize(self._summed(deltas))
        group_keys = deltas.select(self.group)
        stored_totals = self.totals.read(key_pruning_predicate(group_keys)).join(
            group_keys, self.group, "left_semi"
        )
        self.totals.append(self._summed(deltas.unionByName(stored_totals)), label)

    def result(self) -> DataFrame:
        return self.totals.read().filter("tickets > 0")

    def _summed(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self.group).agg(
            *[F.sum(name).alias(name) for name in self.counts]
        )


class WeeklyCounts(CurrentResultCounts):
    """Maintains the dashboard's four summary counts for each week."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, "week date", list(COUNT_METRICS.values()))

    def share(self) -> tuple[Column, list[Column]]:
        week, *conditions = resolve_derived_columns("week", *COUNT_METRICS)
        return week, conditions


class CustomerSentiment(CurrentResultCounts):
    """Maintains each customer's sentiment counts, average and label."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, "customer string", list(SENTIMENT_VALUES))

    def share(self) -> tuple[Column, list[Column]]:
        sentiment = F.col(SENTIMENT)
        customer = F.when(
            sentiment.isin(*SENTIMENT_VALUES), resolve_derived_columns("customer")[0]
        )
        return customer, [sentiment == name for name in SENTIMENT_VALUES]

    def result(self) -> DataFrame:
        average = sentiment_points() / F.col("tickets")
        metrics = {"avg_sentiment": average, "label": sentiment_label(average)}
        return super().result().withColumns(metrics)
