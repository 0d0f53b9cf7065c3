"""Log-structured output tables with atomic batch commits.

Spark writes each batch to its own directory, which is committed by adding a marker file. Partial
writes are therefore invisible, nothing is overwritten, and the cost of an upsert scales with the
batch size rather than the table size. A table supports only one writer at a time.

Tiered compaction merges consecutive batches as the table grows, so each row is rewritten O(log n)
times and a read opens O(log n) batches. Batches written concurrently share a batch number, have
disjoint keys, and count as one logical batch.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, groupby, takewhile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskloom.operators.latest import get_latest_records
from deskloom.operators.lookup import split_by_candidate_keys
from deskloom.session import SKEW_SETTINGS, run_with_bounded_concurrency, unless_set
from deskloom.sources import filesystem
from deskloom.sources.tables import empty_table

# Number of batches at the same level that triggers compaction.
MERGE_WIDTH = 8

_COMMIT_MARKER = "_COMMITTED"
_BATCH_NUMBER_PATTERN = r"/([0-9]+)\.[^/]+/[^/]+\z"
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
# Keep Parquet pages small, since point lookups on a sorted table read one page per key.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


@dataclass(frozen=True)
class Batch:
    """A committed batch directory.

    A `delta` adds to earlier batches, and a `snapshot` supersedes them all. A `merge<level>`
    supersedes earlier batches starting from the batch number in its label.
    """

    number: int
    kind: str
    label: str
    token: str

    @property
    def folder(self) -> str:
        return f"{self.number:09d}.{self.kind}.{self.label}.{self.token}"

    @property
    def level(self) -> int:
        return (
            int(self.kind.removeprefix("merge")) if self.kind.startswith("merge") else 0
        )

    @property
    def hides_from(self) -> int:
        if self.level:
            return int(self.label.removeprefix("merged-from-"))
        return 0 if self.kind == "snapshot" else self.number + 1


@dataclass
class BatchTable:
    """A table stored as committed batch directories under `path`.

    If `key` is set, it must be non-null and unique within a batch. Reads return each key's row from
    the latest batch or, if `version` is set, the row with the highest value in that column.
    `open_schema` enables schema evolution: batches may add columns beyond `schema`, matched by
    name. `sorted_by` enables Parquet page skipping for filters on that column.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    version: str | None = None
    open_schema: bool = False
    sorted_by: str | None = None

    @cached_property
    def batches(self) -> list[Batch]:
        """All committed batches, oldest first."""
        names = filesystem.list_folders_containing(
            self.spark, self.path, _COMMIT_MARKER
        )
        return [
            Batch(int(number), *rest) for number, *rest in (n.split(".") for n in names)
        ]

    @property
    def live_batches(self) -> list[Batch]:
        """The batches not superseded by a later snapshot or compaction."""
        live: list[Batch] = []
        for batch in self.batches:
            while live and live[-1].number >= batch.hides_from:
                live.pop()
            live.append(batch)
        return live

    def find(self, label: str) -> Batch | None:
        """Return the committed batch with the given label, or None."""
        return next(
            (batch for batch in reversed(self.batches) if batch.label == label), None
        )

    def read(self, where: Column | None = None, long_rows: bool = False) -> DataFrame:
        """Read the current table state, optionally filtered by a predicate on the key.

        With `long_rows`, the oldest batch is scanned twice to reduce shuffle volume.
        """
        batches = self.live_batches
        where = F.lit(True) if where is None else where
        groups = _group_by_number(batches)
        if self.key and not self.version and len(groups) > 1:
            # The oldest batch is usually by far the largest, so keep it out of the dedup shuffle.
            base_batches = groups[0]
            newer_batches = list(chain(*groups[1:]))
            upserted_keys = (
                self.read_batches(newer_batches).filter(where).select(*self.key)
            )
            base_df = self._merged(base_batches, where)
            candidate_df, unaffected_df = (
                split_by_candidate_keys(base_df, upserted_keys)
                if long_rows
                else (base_df, base_df.limit(0))
            )
            unchanged_df = candidate_df.join(
                upserted_keys, list(self.key), "left_anti"
            ).unionByName(unaffected_df)
            rows = self._merged(newer_batches, where).unionByName(
                unchanged_df, allowMissingColumns=True
            )
        else:
            rows = self._merged(batches, where)
        return self._with_declared_columns(rows) if self.open_schema else rows

    def read_saves(self) -> DataFrame:
        """Read all live batches without deduplicating, which avoids joins and shuffles.

        `saved_last` flags the rows from the latest batch.
        """
        groups = _group_by_number(self.live_batches)
        result_df = empty_table(self.spark, f"{self.schema}, saved_last boolean")
        for group in groups:
            rows = self.read_batches(group).withColumn(
                "saved_last", F.lit(group is groups[-1])
            )
            result_df = result_df.unionByName(rows, allowMissingColumns=True)
        return result_df

    def read_batches(self, batches: Sequence[Batch]) -> DataFrame:
        """Read the given batches as written, without deduplicating."""
        if not batches:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.option("mergeSchema", self.open_schema)
        if not self.open_schema:
            reader = reader.schema(self.schema)
        return reader.parquet(*[f"{self.path}/{batch.folder}" for batch in batches])

    def added_since(self, batch_count: int) -> DataFrame:
        """Return the rows appended after the first `batch_count` batches."""
        return self.read_batches(
            [b for b in self.batches[batch_count:] if b.kind == "delta"]
        )

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append or upsert the rows, and return them as written.

        Each label is committed at most once, so labeled writes are idempotent across restarts.
        """
        self.compact()
        return self._write(rows, "delta", label)

    def append_all(self, dfs: Iterable[DataFrame], at_once: int = 1) -> None:
        """Append DataFrames with disjoint keys, `at_once` at a time, committing each separately."""
        self.compact()
        if at_once == 1:
            for index, df in enumerate(dfs):
                # Keys are disjoint, so a long run compacts each of these batches only once.
                self.compact(deltas_only=index >= MERGE_WIDTH)
                self._save(df, "delta")
            return
        save_delta = partial(self._save, kind="delta", number=self._next_number())
        run_with_bounded_concurrency(
            self.spark, (partial(save_delta, df) for df in dfs), at_once
        )

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the table contents with a snapshot of the rows, and return them as written."""
        return self._write(rows, "snapshot", label)

    def compact(self, deltas_only: bool = False) -> None:
        """Merge the trailing batches while at least `MERGE_WIDTH` of them are of the same kind."""
        while live := self.live_batches:
            candidates = list(
                takewhile(lambda batch: batch.kind == live[-1].kind, reversed(live))
            )[::-1]
            if len(_group_by_number(candidates)) < MERGE_WIDTH or (
                deltas_only and candidates[0].level
            ):
                return
            rows = self._merged(candidates, F.lit(True))
            rows = rows.repartitionByRange(self.sorted_by) if self.sorted_by else rows
            self._write(
                rows,
                f"merge{candidates[0].level + 1}",
                f"merged-from-{candidates[0].number}",
            )

    def commit(
        self,
        fill: Callable[[str], object],
        kind: str,
        label: str | None = None,
        number: int | None = None,
    ) -> Batch:
        """Call `fill` to write the next batch directory, then add its commit marker."""
        if label and not label.replace("-", "").isalnum():
            raise ValueError(
                f"a label holds only letters, digits and hyphens: {label!r}"
            )
        if label and (existing_batch := self.find(label)):
            return existing_batch
        batch = Batch(
            number or self._next_number(), kind, label or "", uuid4().hex[:12]
        )
        with unless_set(self.spark, SKEW_SETTINGS):
            fill(f"{self.path}/{batch.folder}")
        filesystem.touch(self.spark, f"{self.path}/{batch.folder}/{_COMMIT_MARKER}")
        self.batches.append(batch)
        return batch

    def _next_number(self) -> int:
        return self.batches[-1].number + 1 if self.batches else 1

    def _merged(self, batches: Sequence[Batch], where: Column) -> DataFrame:
        rows = self.read_batches(batches).filter(where)
        needs_dedup = self.key and len(_group_by_number(batches)) > 1
        if needs_dedup:
            number = F.regexp_extract(
                "_metadata.file_path", _BATCH_NUMBER_PATTERN, 1
            ).cast("long")
            rows = rows.withColumn("_batch", number)
        order_cols = [self.version, "_batch"] if self.version else ["_batch"]
        return (
            get_latest_records(rows, self.key, *order_cols).drop("_batch")
            if needs_dedup
            else rows
        )

    def _save(
        self,
        rows: DataFrame,
        kind: str,
        label: str | None = None,
        number: int | None = None,
    ) -> Batch:
        writer = rows.write
        if self.sorted_by:
            writer = rows.sortWithinPartitions(self.sorted_by).write.options(
                **_SMALL_PAGE_OPTIONS
            )
        return self.commit(
            writer.options(**_WRITE_OPTIONS).parquet, kind, label, number
        )

    def _write(self, rows: DataFrame, kind: str, label: str | None) -> DataFrame:
        batch = self._save(rows, kind, label)
        schema = rows.schema if self.open_schema else self.schema
        return self.spark.read.schema(schema).parquet(f"{self.path}/{batch.folder}")

    def _with_declared_columns(self, rows: DataFrame) -> DataFrame:
        return empty_table(self.spark, self.schema).unionByName(
            rows, allowMissingColumns=True
        )


def _group_by_number(batches: Sequence[Batch]) -> list[list[Batch]]:
    return [list(group) for _, group in groupby(batches, lambda batch: batch.number)]


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows as a new snapshot of the table at `path`, and return them as written."""
    return BatchTable(
        rows.sparkSession, path, rows.schema.toNullable().toDDL()
    ).replace(rows)


def publish_folder(
    spark: SparkSession, fill: Callable[[str], object], path: str
) -> str:
    """Call `fill` to write a snapshot directory, commit it, and return its path."""
    return (
        f"{path}/{BatchTable(spark, path, schema='').commit(fill, 'snapshot').folder}"
    )


def has_batches(spark: SparkSession, path: str) -> bool:
    """Return whether any batch has been committed or published at `path`."""
    return bool(filesystem.list_folders_containing(spark, path, _COMMIT_MARKER))


def published_folder(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest snapshot published at `path`."""
    folders = filesystem.list_folders_containing(spark, path, _COMMIT_MARKER)
    if not folders:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return f"{path}/{folders[-1]}"
