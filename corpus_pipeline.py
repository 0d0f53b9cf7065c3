"""Pipeline from raw documents to training shards: three filters, source mixing, and sharding.

Each stage takes the session, the previous stage's output, and the data directory containing the
labels and the benchmark. Every stage except the last preserves its input columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskloom.llm import recipe
from deskloom.llm.contamination import mark_contaminated
from deskloom.llm.corpus import read_corpus_table
from deskloom.llm.near_copies import remove_near_duplicates
from deskloom.llm.sharding import assign_shards
from deskloom.sources.workspace import materialize_and_clean_up

# Columns the operators read. All others are aliased to avoid collisions with operator outputs.
_STAGE_INPUT_COLUMNS = ("doc_id", "text", "source")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labels in `sf_dir`."""
    scored = recipe.train_toxicity_model(spark, sf_dir).score(
        _alias_passthrough_columns(docs)
    )
    return _restore_columns(
        docs, scored.filter(F.col("score") < recipe.TOXICITY_THRESHOLD)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest ID in each group."""
    return _restore_columns(
        docs, remove_near_duplicates(_alias_passthrough_columns(docs))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that contain an item from the benchmark in `sf_dir`."""
    flagged = mark_contaminated(
        _alias_passthrough_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _restore_columns(docs, flagged.filter("NOT contaminated"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, emitting each document zero, one or two times."""
    mixed = recipe.mix(_alias_passthrough_columns(docs))
    return _restore_columns(docs, mixed.withColumn("finish", F.explode("finish_times")))


def into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a `shard` and a `slot` within that shard."""
    return assign_shards(docs, recipe.NUM_SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("sharding", into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _internal_column_names(docs: DataFrame) -> list[str]:
    return [
        name if name in _STAGE_INPUT_COLUMNS else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    return docs.toDF(*_internal_column_names(docs))


def _restore_columns(docs: DataFrame, result_df: DataFrame) -> DataFrame:
    return result_df.select(_internal_column_names(docs)).toDF(*docs.columns)
