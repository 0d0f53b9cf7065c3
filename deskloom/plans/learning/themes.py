"""Cluster feature requests into themes using k-means on the words in their descriptions.

Descriptions with the same word set collapse into one weighted point, so duplicates add no rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskloom.functions.scores import DESCRIPTION
from deskloom.functions.text import has_text, words
from deskloom.operators.clusters import sparse_k_means
from deskloom.operators.latest import top_n_per_key
from deskloom.operators.lookup import skew_aware_join
from deskloom.plans.current import current_results
from deskloom.sources.batch_table import publish
from deskloom.sources.workspace import (
    materialize,
    materialize_with_metrics,
    materialize_and_clean_up,
)

NUM_THEMES = 30
NUM_TOP_WORDS = 6


def find_themes(
    results: DataFrame, folder: str, num_themes: int = NUM_THEMES, seed: int = 0
) -> DataFrame:
    """Assign each request with a description a `theme`, ranked by size, and write `themes`."""
    current = current_results(
        results, "flagged", F.col(DESCRIPTION).alias("feature_request")
    )
    requests = (
        current.filter(F.col("flagged") & has_text("feature_request"))
        .select("ticket_id", "feature_request")
        .withColumn("words", F.sort_array(F.array_distinct(words("feature_request"))))
    )
    word_sets, counts = materialize_with_metrics(
        requests.groupBy("words").count(), wordings=F.count("*"), rows=F.sum("count")
    )
    num_clusters = min(num_themes, counts["wordings"])
    clustered = materialize_and_clean_up(
        results.sparkSession,
        lambda: _cluster_texts(word_sets, counts["rows"], num_clusters, seed),
    )
    cluster_sizes = clustered.groupBy("cluster").agg(F.sum("count").alias("theme_size"))
    size_window = Window.orderBy(F.desc("theme_size"), "cluster")
    summary = (
        cluster_sizes.withColumn("theme", F.row_number().over(size_window))
        .join(_top_words_per_cluster(clustered, counts["rows"]), "cluster", "left")
        .select("theme", "theme_size", "typical_words", "cluster")
    )
    theme_lookup = clustered.join(
        F.broadcast(publish(summary, f"{folder}/themes")), "cluster"
    )
    return requests.join(theme_lookup, "words").select(
        "ticket_id", "feature_request", "theme", "theme_size"
    )


def _cluster_texts(
    word_sets: DataFrame, num_requests: int | None, num_clusters: int, seed: int
) -> DataFrame:
    """Cluster word sets as L2-normalized vectors, weighted by IDF across all requests."""
    if num_clusters < 2:
        return word_sets.withColumn("cluster", F.lit(0))
    points = word_sets.withColumn("point", F.xxhash64("words"))
    point_words = points.select(
        "point", "count", F.explode_outer("words").alias("dimension")
    )
    idf = point_words.groupBy("dimension").agg(
        F.log(num_requests / F.sum("count")).alias("rarity")
    )
    l2_norm = F.sqrt(F.sum(F.pow("rarity", 2)).over(Window.partitionBy("point")))
    vector_entries = skew_aware_join(point_words, idf, ["dimension"]).select(
        *point_words.columns,
        F.zeroifnull(F.try_divide("rarity", l2_norm)).alias("value"),
    )
    assignments = sparse_k_means(materialize(vector_entries), num_clusters, seed)
    return points.join(assignments, ["point", "count"]).drop("point")


def _top_words_per_cluster(clustered: DataFrame, num_requests: int | None) -> DataFrame:
    """Return each cluster's top words by TF-IDF, with IDF computed across all requests."""
    word_counts = (
        clustered.withColumn("word", F.explode("words"))
        .groupBy("cluster", "word")
        .agg(F.sum("count").alias("uses"))
    )
    idf = F.log(F.lit(num_requests) / F.sum("uses").over(Window.partitionBy("word")))
    scored = word_counts.withColumn("weight", F.col("uses") * idf)
    top_words = top_n_per_key(
        scored, ["cluster"], [F.desc("weight"), "word"], NUM_TOP_WORDS, "place"
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("place", "word")))
    return top_words.groupBy("cluster").agg(ranked_words["word"].alias("typical_words"))
