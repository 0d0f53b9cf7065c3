"""A rate-limited text service that calls a hosted model from the executors."""

import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskloom.services.base import BATCH_SIZE, ModelSettings, TextService

# Takes the instructions, prompt and settings, and returns the response text.
Client = Callable[[str, str, ModelSettings], str]

_ANSWER_TYPES = (pa.bool_(), pa.string(), pa.int32(), pa.int32())


class RequestFailed(Exception):
    """Raised by a client for a retryable failure. Any other exception fails the job."""


class RateLimited(RequestFailed):
    """Raised when the service rejects a request for exceeding its rate limit."""


class Answer(NamedTuple):
    """The response and request counts for a single prompt."""

    answered: bool
    reply_text: str | None
    requests: int
    rate_limited: int


class DryRunService(TextService):
    """A no-op service for testing a job's inputs, prompts and outputs without API costs."""

    def ask(
        self, prompts: DataFrame, key: str, instructions: str, settings: ModelSettings
    ) -> DataFrame:
        return _with_empty_answers(prompts)

    def batches_at_once(self, spark: SparkSession) -> int:
        return spark.sparkContext.defaultParallelism

    def folder_for(self, output: str) -> str:
        """Return a subdirectory so dry-run rows never replace or get reused as paid responses."""
        return f"{output}/dry-run"


@dataclass(frozen=True)
class HostedService(TextService):
    """Distributes prompts across `tasks` partitions, each with `threads` concurrent requests.

    Each task is throttled to an equal share of `requests_per_minute`, including retries, so tasks
    need no coordination. Progress is checkpointed roughly every `minutes_per_batch` minutes. A
    retried task resends its requests; keep speculative execution disabled for the same reason.
    """

    client: Client
    requests_per_minute: float = 600
    tasks: int = 8
    threads: int = 8
    minutes_per_batch: float = 10

    def ask(
        self, prompts: DataFrame, key: str, instructions: str, settings: ModelSettings
    ) -> DataFrame:
        process_partition = partial(self._answer_batches, instructions, settings)
        return prompts.repartition(self.tasks, key).mapInArrow(
            process_partition, _with_empty_answers(prompts).schema
        )

    @property
    def batch_size(self) -> float:
        return min(BATCH_SIZE, self.requests_per_minute * self.minutes_per_batch)

    def _answer_batches(
        self,
        instructions: str,
        settings: ModelSettings,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rate_limiter = RateLimiter(60 * self.tasks / self.requests_per_minute)

        def send_request(prompt: str) -> str:
            rate_limiter.wait()
            return self.client(instructions, prompt, settings)

        with ThreadPoolExecutor(self.threads) as pool:
            for batch in batches:
                prompts = batch.column("prompt").to_pylist()
                answers = list(
                    pool.map(partial(ask_with_retries, send_request, settings), prompts)
                )
                batch = batch.drop_columns("prompt")
                for index, name in enumerate(Answer._fields):
                    values = pa.array(
                        [answer[index] for answer in answers], _ANSWER_TYPES[index]
                    )
                    batch = batch.append_column(name, values)
                yield batch


class RateLimiter:
    """Limits a task to one request every `interval_seconds`, shared across its threads."""

    def __init__(self, interval_seconds: float):
        self._gap = interval_seconds
        self._next_start = time.monotonic()
        self._lock = threading.Lock()

    def wait(self) -> None:
        """Block until the calling thread may send its next request."""
        with self._lock:
            now = time.monotonic()
            start = max(now, self._next_start)
            self._next_start = start + self._gap
        time.sleep(start - now)


def ask_with_retries(
    request: Callable[[str], str], settings: ModelSettings, prompt: str | None
) -> Answer:
    """Try a request up to `max_attempts` times, with linear backoff after each failure."""
    if prompt is None:
        return Answer(False, None, 0, 0)
    rate_limited_count = 0
    for attempt in range(1, settings.max_attempts + 1):
        try:
            return Answer(True, request(prompt), attempt, rate_limited_count)
        except RequestFailed as error:
            rate_limited_count += isinstance(error, RateLimited)
            time.sleep(settings.backoff_seconds * attempt)
    return Answer(False, None, settings.max_attempts, rate_limited_count)


def _with_empty_answers(prompts: DataFrame) -> DataFrame:
    empty_answer = Answer(F.lit(False), F.lit(None).cast("string"), F.lit(0), F.lit(0))
    return prompts.drop("prompt").withColumns(empty_answer._asdict())
