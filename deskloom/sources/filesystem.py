"""Filesystem operations that DataFrame readers and writers do not provide.

These use Hadoop's `FileSystem` API, so they work on any storage that Spark can read.
"""

import re

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def literal(path: str) -> str:
    """Escape glob metacharacters so the path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_folders_containing(
    spark: SparkSession, parent: str, file_name: str
) -> list[str]:
    """Return the sorted names of the subdirectories of `parent` that contain `file_name`."""
    fs, pattern = _get_filesystem_and_path(spark, f"{literal(parent)}/*/{file_name}")
    statuses = fs.globStatus(pattern) or []
    return sorted(status.getPath().getParent().getName() for status in statuses)


def matches_any(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_input_files(source: DataFrame) -> DataFrame:
    """Return the `uri` of each input file of `source`, parallelized entirely within the JVM."""
    spark = source.sparkSession
    jvm = source.sparkSession._jvm
    encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    input_files = jvm.scala.Predef.genericWrapArray(source._jdf.inputFiles()).toSeq()
    num_partitions = spark.sparkContext.defaultParallelism
    uris = spark._jsc.sc().parallelize(input_files, num_partitions, encoder.clsTag())
    return DataFrame(spark._jsparkSession.createDataset(uris, encoder), spark).toDF(
        "uri"
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories; fail if the file already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


class OwnedFolder:
    """A temporary directory created by this run. Only this run may move or delete it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._store, self._location = _get_filesystem_and_path(spark, path)
        if self._store.exists(self._location):
            raise FileExistsError(path)
        self._store.mkdirs(self._location)
        self._store.deleteOnExit(self._location)

    def hand_over(self, subdir: str, target: str) -> None:
        """Move a subdirectory to `target` on the same filesystem."""
        source, destination = (
            _get_filesystem_and_path(self._spark, p)[1]
            for p in (f"{self.path}/{subdir}", target)
        )
        if not self._store.rename(source, destination):
            raise OSError(f"could not move {source} to {destination}")

    def remove(self) -> None:
        """Delete the directory immediately instead of on application exit."""
        self._store.delete(self._location, True)
        self._store.cancelDeleteOnExit(self._location)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
