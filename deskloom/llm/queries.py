"""Queries that run each corpus operator on the `documents` table, with one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskloom.llm.contamination import mark_contaminated
from deskloom.llm.corpus import read_corpus_table, text_or_empty
from deskloom.llm.exact_copies import mark_exact_copies
from deskloom.llm.near_copies import Similarity, mark_near_copies
from deskloom.llm.personal_data import find_personal_data
from deskloom.llm.quality import add_text_statistics, fit_quality
from deskloom.llm.recipe import (
    QUALITY_THRESHOLD,
    NUM_SHARDS,
    TOXICITY_THRESHOLD,
    held_out,
    mix,
    train_toxicity_model,
    read_training_labels,
)
from deskloom.llm.repeated_bytes import remove_repeated_bytes
from deskloom.llm.repeated_lines import remove_repeated_units
from deskloom.llm.sharding import assign_shards, stored_size
from deskloom.llm.spans import covered_length
from deskloom.sources.workspace import materialize

_COUNTED_PII_TYPES = ("email", "ip", "card", "phone")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, keeping identical texts together."""
    doc_sizes = _read_documents(spark, data_dir).select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )
    sharded = assign_shards(
        materialize(doc_sizes), NUM_SHARDS, F.col("size"), F.col("text_hash")
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and an 80% similarity threshold."""
    marked = mark_near_copies(_read_documents(spark, data_dir), Similarity(width=4))
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training on the non-holdout labels."""
    features = materialize(
        add_text_statistics(_read_documents(spark, data_dir)).select(
            "doc_id", "statistics"
        )
    )
    examples = features.join(read_training_labels(spark, data_dir, "quality"), "doc_id")
    return _select_predictions(
        fit_quality(examples, F.col("label")).score(features), QUALITY_THRESHOLD
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents with 80% of a benchmark item's five-word shingles or all of a shorter item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    best_match = F.get("matches", 0)
    return mark_contaminated(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        F.coalesce(best_match["containment"], F.lit(0.0)).alias("containment"),
        best_match["item_id"].alias("best_item"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, training on the non-holdout labels."""
    scored = train_toxicity_model(spark, data_dir).score(
        _read_documents(spark, data_dir)
    )
    return _select_predictions(scored, TOXICITY_THRESHOLD)


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep per group."""
    marked = mark_exact_copies(_read_documents(spark, data_dir))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and sentences, and return removal metrics per document."""
    cleaned = remove_repeated_units(_read_documents(spark, data_dir), "wrapped line")
    return cleaned.select(*_removal_metrics("kept_text"), "removed")


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings, and return removal metrics per document."""
    return remove_repeated_bytes(_read_documents(spark, data_dir)).select(
        *_removal_metrics("kept_bytes")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest for the main PII types."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in _COUNTED_PII_TYPES
        ],
        F.sha2(format_spans(filter_findings(*_COUNTED_PII_TYPES)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    sampled_words = (F.col("size") * F.col("repeats")).alias("taken")
    mixed = mix(_read_documents(spark, data_dir))
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "repeats"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def _removal_metrics(cleaned_col: str) -> list[Column]:
    return [
        F.col("doc_id"),
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        covered_length(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2(cleaned_col, 256).alias("kept_sha256"),
    ]
