"""Shared storage for intermediate tables and, by default, job outputs.

Intermediate results are written as Parquet under `spark.checkpoint.dir`. This truncates lineage,
survives executor loss, and gives the optimizer accurate size statistics for downstream joins.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from deskloom.session import SKEW_SETTINGS, unless_set
from deskloom.sources.filesystem import OwnedFolder, exists

OUTPUT_SETTING = "spark.deskloom.outputDir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Maximum number of hash buckets under one parent partition directory.
_PARTS_AT_ONCE = 64

_scratch_scope: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_folder = OwnedFolder(
        spark, f"file://{tempfile.gettempdir()}/deskloom-{uuid4().hex}"
    )
    sc.setCheckpointDir(temp_folder.path)
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, job: str, given: str | None = None) -> str:
    """Return `given`, or else a unique output path, under `spark.deskloom.outputDir` if set."""
    if given:
        return given
    root = spark.conf.get(OUTPUT_SETTING, None) or f"{shared_folder(spark)}/deskloom"
    return f"{root}/{job}-{uuid4().hex}"


def new_scratch_folder(spark: SparkSession, parent: str | None = None) -> OwnedFolder:
    """Return a new folder, deleted when the enclosing `scratch_scope` or the application exits."""
    folder = OwnedFolder(
        spark, f"{parent or shared_folder(spark)}/scratch-{uuid4().hex}"
    )
    if (scoped_folders := _scratch_scope.get()) is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created inside the block or decorated function."""
    scoped_folders: list[OwnedFolder] = []
    token = _scratch_scope.set(scoped_folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so it is computed only once."""
    return _write_and_read_back(
        rows, new_scratch_folder(rows.sparkSession), *partition_by
    )


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate scratch tables it created."""
    folder = new_scratch_folder(spark)
    with scratch_scope():
        return _write_and_read_back(build(), folder)


def _write_and_read_back(
    rows: DataFrame, folder: OwnedFolder, *partition_by: str
) -> DataFrame:
    return rows.sparkSession.read.schema(rows.schema).parquet(
        _write(rows, folder, *partition_by)
    )


def _write(
    rows: DataFrame, folder: OwnedFolder, *partition_by: str, **options: Any
) -> str:
    path = f"{folder.path}/rows"
    # Shuffle files are never reused once the table is written, so clean them up eagerly.
    with unless_set(
        rows.sparkSession, {_SHUFFLE_CLEANUP_SETTING: "true", **SKEW_SETTINGS}
    ):
        rows.write.options(**options).parquet(
            path, partitionBy=list(partition_by) or None
        )
    return path


def split_by_key(rows: DataFrame, count: int, *key: str) -> Iterator[DataFrame]:
    """Hash-partition the rows by `key` into `count` DataFrames that are cheap to read separately.

    The rows are written once and each bucket is opened lazily, so `count` can be arbitrarily large.
    """
    if count <= 1:
        yield rows
        return
    spark = rows.sparkSession
    bucket = F.pmod(F.xxhash64(*key), count)
    partition_cols = {
        "scratch_shelf": bucket - bucket % _PARTS_AT_ONCE,
        "scratch_part": bucket,
    }
    bucketed_df = rows.withColumns(partition_cols).hint("rebalance", "scratch_part")
    path = _write(bucketed_df, new_scratch_folder(spark), *partition_cols)
    for i in range(count):
        bucket_path = f"{path}/scratch_shelf={i - i % _PARTS_AT_ONCE}/scratch_part={i}"
        if exists(spark, bucket_path):
            yield spark.read.schema(rows.schema).parquet(bucket_path)
        else:
            yield spark.createDataFrame([], rows.schema)


def split_by_size(rows: DataFrame, size: int) -> Iterator[DataFrame]:
    """Yield chunks of `size` rows, the last possibly smaller, writing once without a shuffle."""
    spark = rows.sparkSession
    path = _write(rows, new_scratch_folder(spark), maxRecordsPerFile=size)
    reader = spark.read.schema(rows.schema)
    file = F.col("_metadata.file_name")
    row_index = F.col("_metadata.row_index")

    def read_chunk(file_slices: list[tuple[str, int, int]]) -> DataFrame:
        (first, start, _), (last, _, stop) = file_slices[0], file_slices[-1]
        in_range = ((file != first) | (row_index >= start)) & (
            (file != last) | (row_index < stop)
        )
        return reader.parquet(*[f"{path}/{name}" for name, _, _ in file_slices]).filter(
            in_range
        )

    file_slices, remaining = [], size
    for name, row_count in sorted(reader.parquet(path).groupBy(file).count().collect()):
        start = 0
        while start < row_count:
            slice_size = min(remaining, row_count - start)
            file_slices.append((name, start, start + slice_size))
            start, remaining = start + slice_size, remaining - slice_size
            if not remaining:
                yield read_chunk(file_slices)
                file_slices, remaining = [], size
    if file_slices:
        yield read_chunk(file_slices)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and compute the given aggregate metrics in the same pass."""
    observed_df, observation = observe_metrics(rows, **metrics)
    return materialize(observed_df), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, rows=F.count("*"))
    return materialized_df, metrics["rows"]


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Return the observed DataFrame and an `Observation` that holds the metrics after a write."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_cols), observation
