"""Exact deduplication using only DataFrame operations."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskloom.llm.corpus import (
    IDENTITY_COLUMNS,
    WHITESPACE,
    join_on_identity,
    identity_keys,
    text_or_empty,
)
from deskloom.operators.lookup import skew_aware_join
from deskloom.sources.workspace import materialize, materialize_and_clean_up


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, text)


def mark_exact_copies(docs: DataFrame, hash_bytes: int = 16) -> DataFrame:
    """Group texts that are identical ignoring whitespace, and mark one per group to keep.

    Adds `keep_id`, the id of the group's longest original text (ties go to the smallest id);
    `kept`, whether this row is that document; `group_size`; and `text_sha256`, the digest of the
    normalized text.

    Rows are first grouped by a hash of `hash_bytes` bytes, without their texts. Only rows that
    share a hash are then grouped by content, so a collision never merges different texts. Both
    steps use map-side aggregation, and the joins back allow Spark to split skewed groups.

    Null, empty and blank texts form one group. Rows with the same id and text all count toward
    `group_size`, and are kept or dropped together.
    """
    normalized_text = remove_whitespace(text_or_empty())

    def build_annotations() -> DataFrame:
        digest = F.unhex(F.sha2(normalized_text, 256)).alias("digest")
        negative_length = (-F.length(text_or_empty())).alias("shortness")
        digests = materialize(
            docs.select(*identity_keys(), "doc_id", negative_length, digest)
        )
        row_counts = digests.groupBy(digests.columns).agg(F.count("*").alias("rows"))
        hashed_docs = row_counts.withColumn(
            "hash", F.substring("digest", 1, hash_bytes)
        )
        duplicates = _resolve_duplicate_groups(
            hashed_docs, docs.select(*identity_keys(), "text"), normalized_text
        )
        return hashed_docs.join(duplicates, list(IDENTITY_COLUMNS), "left").select(
            *IDENTITY_COLUMNS,
            F.nvl2("keeper", "keeper.doc_id", "doc_id").alias("keep_id"),
            F.coalesce("group_size", "rows").alias("group_size"),
            F.coalesce("kept", F.lit(True)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    return join_on_identity(
        docs, materialize_and_clean_up(docs.sparkSession, build_annotations)
    )


def _resolve_duplicate_groups(
    hashed_docs: DataFrame, texts: DataFrame, normalized_text: Column
) -> DataFrame:
    """Return the group size and canonical document for each document with a non-unique hash."""
    shared_hashes = (
        hashed_docs.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidates = texts.join(
        skew_aware_join(hashed_docs, shared_hashes, ["hash"], "inner"),
        list(IDENTITY_COLUMNS),
    )
    candidates = materialize(
        candidates.withColumn("text", normalized_text.cast("binary"))
    )
    groups = candidates.groupBy("hash", "text").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct("shortness", *IDENTITY_COLUMNS, "doc_id")).alias("keeper"),
    )
    is_canonical = F.expr(
        "doc_key = keeper.doc_key AND text_key = keeper.text_key"
    ).alias("kept")
    joined = skew_aware_join(candidates, groups, ["hash", "text"], "inner")
    return joined.select(
        *IDENTITY_COLUMNS, "group_size", "keeper", is_canonical
    ).distinct()
