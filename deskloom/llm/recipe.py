"""Production settings shared by the corpus queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskloom.llm.corpus import read_corpus_table
from deskloom.llm.mixing import assign_cyclic_weights, mix_sources
from deskloom.llm.toxicity import ToxicityModel, fit_toxicity, sample_labelled_documents

QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_REPEATS = 2
NUM_SHARDS = 8


def held_out() -> Column:
    """Check whether a document is in the one-third holdout set. False if `doc_id` is null."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read `doc_id` and `label_col` (as `label`) for labelled documents outside the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~held_out()).select("doc_id", F.col(label_col).alias("label"))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled training documents in `data_dir`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    examples = sample_labelled_documents(
        docs, read_training_labels(spark, data_dir, "toxic")
    )
    return fit_toxicity(examples, F.col("label"))


def mix(docs: DataFrame) -> DataFrame:
    """Apply `mix_sources` with the production weights, budget and repeat limit."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), BUDGET_SHARE, MAX_REPEATS
    )
