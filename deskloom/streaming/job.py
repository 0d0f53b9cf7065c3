"""Base class for the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from deskloom.session import SKEW_SETTINGS, STATE_SETTINGS, unless_set
from deskloom.sources.batch_table import BatchTable
from deskloom.sources.workspace import scratch_scope

# Unless this is capped, Spark launches one task per file in a micro-batch just to get its size.
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


class StreamJob(ABC):
    """A streaming job that maintains its tables and checkpoint under `folder`.

    On restart, Spark replays the uncommitted micro-batch with the same label, so `apply` must be
    idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. `1 minute`), or else `availableNow`.

        Uses the RocksDB state store unless the session configures another provider.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        checkpoint_dir = f"{self.folder}/progress"
        # A streaming query copies the session config when it starts.
        with unless_set(self.spark, STATE_SETTINGS | SKEW_SETTINGS):
            return writer.foreachBatch(self._handle).start(
                checkpointLocation=checkpoint_dir
            )

    def catch_up(self, *streams: DataFrame, every: str | None = None) -> DataFrame:
        """Start the query, wait for it to terminate, and return the result."""
        parallelism = self.spark.sparkContext.defaultParallelism
        with unless_set(self.spark, {_LISTING_PARALLELISM_SETTING: str(parallelism)}):
            self.start(*streams, every=every).awaitTermination()
        return self.result()

    def keyed_table(
        self, name: str, schema: str, *key_cols: str, version: str | None = None
    ) -> BatchTable:
        """Return a keyed `BatchTable` under this job's folder."""
        return BatchTable(
            self.spark, f"{self.folder}/{name}", schema, key_cols, version
        )

    def _handle(self, batch_df: DataFrame, number: int) -> None:
        with scratch_scope():
            self.apply(batch_df, f"batch-{number}")
