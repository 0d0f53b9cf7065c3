"""Read directories of text files as one row per file or, for large files, one row per line.

Every row includes the `file_name` and the file's `modified` timestamp. Whole files are read with
the `binaryFile` source, which opens small files several times faster than `wholetext`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskloom.functions.times import to_utc_ntz
from deskloom.sources.filesystem import list_input_files

# Export files may be named `<file id>_<time received>.csv`, and notes files
# `<file id>_<URL-encoded owner>.json`.
_RECEIVED_PATTERN = "yyyyMMdd'T'HHmmss[.SSSSSS]"
_EXPORT_NAME_PATTERN = r"\A(-?[0-9]+)_([0-9]{8}T[0-9.]+)\.csv(?:\.gz|\.bz2)?\z"
_NOTES_NAME_PATTERN = r"\A(?:(-?[0-9]+)_)?(.*?)(?:\.json)?\z"
_COMPRESSED_NAME_PATTERN = r"\.(?:gz|bz2)\z"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_folder(
    spark: SparkSession, folder: str, max_bytes: int | None = None
) -> DataFrame:
    """Read every file in `folder` into `file_text`, including empty files.

    If `max_bytes` is set, larger files and compressed files are skipped; use `read_lines` for them.
    """
    files = spark.read.format("binaryFile").load(folder)
    small_files = files if max_bytes is None else files.filter(~_is_large(max_bytes))
    return _decode_file_contents(small_files).unionByName(_find_unscanned_files(files))


def read_lines(
    spark: SparkSession, paths: str | list[str], above_bytes: int
) -> DataFrame:
    """Read each LF-delimited `line` of files that are compressed or larger than `above_bytes`.

    Uncompressed files are read in parallel blocks. Sort by `block` and `line_order` for file order.
    """
    lines = spark.read.text(paths, lineSep="\n").filter(_is_large(above_bytes))
    return lines.select(
        *_file_columns(),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_order"),
        F.col("value").alias("line"),
    )


def read_sizes(
    spark: SparkSession, paths: str | list[str], above_bytes: int
) -> DataFrame:
    """Return the uncompressed size (`file_bytes`) of each file that `read_lines` reads.

    Compressed files must be decompressed, and are undercounted by one byte if they end in a comma.
    """
    is_compressed = F.col("_metadata.file_name").rlike(_COMPRESSED_NAME_PATTERN)
    uncompressed_files = spark.read.load(paths, "binaryFile").filter(
        _is_large(above_bytes) & ~is_compressed
    )
    chunks = spark.read.text(paths, lineSep=",").filter(is_compressed)
    decompressed_sizes = chunks.groupBy(*_file_columns()).agg(
        F.sum(F.octet_length("value") + 1) - 1
    )
    return uncompressed_files.select(
        *_file_columns(), F.col("length").alias("file_bytes")
    ).union(decompressed_sizes)


def stream_folder(
    spark: SparkSession, folder: str, max_bytes: int, files_per_batch: int = 100_000
) -> DataFrame:
    """Stream the non-empty files that land in `folder`.

    Each row has either `file_text` or, for files that need `read_lines`, only `large_path`.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    files = reader.load(folder, "binaryFile", _FILE_SCHEMA)
    large_files = files.filter(_is_large(max_bytes)).select(
        F.col("path").alias("large_path")
    )
    return _decode_file_contents(files.filter(~_is_large(max_bytes))).unionByName(
        large_files, True
    )


def list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the zero-byte files, which Spark lists but excludes from scans."""
    return _find_unscanned_files(spark.read.format("binaryFile").load(folder))


def as_export_files(files: DataFrame) -> DataFrame:
    """Add `file_id` and `received_at` to match the `export_files` schema.

    Files that do not follow the naming convention fall back to a name hash and modification time.
    """
    timestamp_str = F.regexp_extract("file_name", _EXPORT_NAME_PATTERN, 2)
    parsed_timestamp = F.to_timestamp_ntz(
        F.nullif(timestamp_str, F.lit("")), F.lit(_RECEIVED_PATTERN)
    )
    metadata_cols = {
        "file_id": _file_id(_EXPORT_NAME_PATTERN),
        "received_at": F.coalesce(parsed_timestamp, "modified"),
    }
    return files.withColumns(metadata_cols).drop("modified")


def as_note_files(files: DataFrame) -> DataFrame:
    """Add `file_id` and `owner_email` to match the `note_files` schema."""
    owner_email = _percent_decode(F.regexp_extract("file_name", _NOTES_NAME_PATTERN, 2))
    metadata_cols = {
        "file_id": _file_id(_NOTES_NAME_PATTERN),
        "owner_email": owner_email,
    }
    return files.withColumns(metadata_cols).drop("modified")


def _is_large(threshold_bytes: int) -> Column:
    metadata = F.col("_metadata")
    return (metadata["file_size"] > threshold_bytes) | metadata["file_name"].rlike(
        _COMPRESSED_NAME_PATTERN
    )


def _decode_file_contents(files: DataFrame) -> DataFrame:
    return files.select(
        *_file_columns(), F.col("content").cast("string").alias("file_text")
    )


def _find_unscanned_files(files: DataFrame) -> DataFrame:
    spark = files.sparkSession
    file_name = _percent_decode(F.substring_index("uri", "/", -1))
    listed_files = list_input_files(files).select(file_name.alias("file_name"))
    # This metadata-only scan opens no files, so one task per core is enough.
    scanned_files = files.select(*_file_columns()).coalesce(
        spark.sparkContext.defaultParallelism
    )
    return listed_files.join(scanned_files, "file_name", "left_anti").select(
        "file_name",
        to_utc_ntz(F.current_timestamp()).alias("modified"),
        F.lit("").alias("file_text"),
    )


def _file_columns() -> list[Column]:
    return [
        _percent_decode(F.col("_metadata.file_name")).alias("file_name"),
        to_utc_ntz(F.col("_metadata.file_modification_time")).alias("modified"),
    ]


def _file_id(name_pattern: str) -> Column:
    parsed_id = F.regexp_extract("file_name", name_pattern, 1).try_cast("long")
    return F.coalesce(parsed_id, F.xxhash64("file_name"))


def _percent_decode(name: Column) -> Column:
    """Decode percent escapes in `name`, preserving literal plus signs."""
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)
