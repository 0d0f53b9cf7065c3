"""Base interface and settings for text generation services."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskloom.sources.workspace import split_by_key, split_by_size

OK = "OK"
PARSE_ERROR = "PARSE_ERROR"
API_ERROR = "API_ERROR"
NOT_SENT = "NOT_SENT"

# Approximate number of prompts between checkpoints, unless overridden in the job's settings.
BATCH_SIZE = 25_000


@dataclass(frozen=True)
class ModelSettings:
    """Model and retry settings. Backoff is linear: n * `backoff_seconds` after the n-th failure.

    `batch_size` is the number of prompts per saved batch; if unset, the service default applies.
    """

    model: str | None = None
    max_tokens: int = 1024
    max_attempts: int = 3
    backoff_seconds: float = 5.0
    batch_size: int | None = None

    def __post_init__(self):
        if self.max_attempts < 1:
            raise ValueError("max_attempts must be positive")
        if self.batch_size is not None and self.batch_size < 1:
            raise ValueError("batch_size must be positive")
        if self.backoff_seconds < 0:
            raise ValueError("backoff_seconds must not be negative")


class TextService(ABC):
    """Base class for services that generate responses for a DataFrame of prompts."""

    @abstractmethod
    def ask(
        self, prompts: DataFrame, key: str, instructions: str, settings: ModelSettings
    ) -> DataFrame:
        """Send each row's `prompt`, retrying until it succeeds or `max_attempts` is reached.

        The result drops `prompt` and adds `answered`, a nullable `reply_text`, and the `requests`
        and `rate_limited` counts. Null prompts are never sent. Every evaluation of the result
        resends the requests, so materialize it before reuse.
        """

    @property
    def batch_size(self) -> float:
        """The number of prompts a job should process between checkpoints."""
        return BATCH_SIZE

    def batches_at_once(self, spark: SparkSession) -> int:
        """Return the batch concurrency limit. An interruption loses all in-flight batches."""
        return 1

    def in_batches(
        self,
        rows: DataFrame,
        count: int,
        key: str,
        settings: ModelSettings,
        together: Sequence[str] = (),
    ) -> Iterator[DataFrame]:
        """Split the `count` rows into one or more batches to send and save separately.

        Rows with the same values in the `together` columns go into the same batch.
        """
        batch_size = math.ceil(settings.batch_size or self.batch_size)
        if together:
            return split_by_key(rows, math.ceil(count / batch_size), *together)
        return split_by_size(rows, batch_size) if count > batch_size else iter([rows])

    def folder_for(self, output: str) -> str:
        """Return the directory for this service's responses, given the job's output directory."""
        return output

    def narrowed(self, keys: DataFrame, count: int) -> "TextService":
        """Return a service that may assume only these `count` keys will be requested."""
        return self

    def settled(self) -> "TextService":
        """Return a service prepared for reuse across multiple calls."""
        return self

    def continued(self, keys: DataFrame) -> "TextService":
        """Return a service for a resumed run, where `spent` is each key's prior request count."""
        return self


def reply_status(parsed: Column) -> Column:
    """Return the status of a row produced by `ask`, given its parsed response."""
    return (
        F.when(parsed.isNotNull(), OK)
        .when(F.col("answered"), PARSE_ERROR)
        .when(F.col("requests") > 0, API_ERROR)
        .otherwise(NOT_SENT)
    )
