"""Corpus table schemas and helpers for joining per-document results back to the documents.

Operators work on narrow intermediate tables that identify documents by `IDENTITY_COLUMNS`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskloom.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}
WHITESPACE = " \t\n\x0b\x0c\r"

IDENTITY_COLUMNS = ("doc_key", "text_key")
IDENTITY_SCHEMA = "doc_key long, text_key long"
_NULL_ID_SENTINEL = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from `data_dir` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def identity_keys() -> list[Column]:
    """Return two non-null keys that identify a document even if its id is null or duplicated."""
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    return [doc_key.alias("doc_key"), F.xxhash64("text").alias("text_key")]


def join_on_identity(
    docs: DataFrame,
    annotations: DataFrame,
    also_on: tuple[str, ...] = (),
    **defaults: Column
) -> DataFrame:
    """Left join `annotations`, which must have at most one row per join key, onto the documents.

    `defaults` supplies values for unmatched documents. `also_on` lists null-safe join keys to use
    in addition to `IDENTITY_COLUMNS`.
    """
    # Compute the keys before the join to avoid shuffling the text when it is not needed.
    key_col = unused_column_name(docs)
    keyed_docs = docs.withColumn(key_col, F.struct(*identity_keys()))
    annotation_col = unused_column_name(keyed_docs)
    fields = F.col(annotation_col)
    conditions = [F.col(key_col)[name] == fields[name] for name in IDENTITY_COLUMNS]
    conditions += [F.col(name).eqNullSafe(fields[name]) for name in also_on]
    new_columns = {
        name: fields[name]
        for name in annotations.columns
        if name not in IDENTITY_COLUMNS + also_on
    }
    new_columns |= {
        name: F.coalesce(new_columns[name], value) for name, value in defaults.items()
    }
    joined = keyed_docs.join(
        annotations.select(F.struct("*").alias(annotation_col)), conditions, "left"
    )
    return joined.withColumns(new_columns).drop(key_col, annotation_col)


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = "spare"
    while name in existing_names:
        name += "_"
    return name
