"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations."""

from collections.abc import Sequence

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
from deskloom.operators.ordering import number_rows, running_total_in_order
from deskloom.sources.workspace import (
    materialize,
    materialize_with_metrics,
    materialize_and_clean_up,
)


def word_count(text: Column) -> Column:
    """Count the words in the text, delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(f"[^{WHITESPACE}]+")).cast("long")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code point order with nulls last."""
    sources = materialize(docs.select("source").distinct())
    numbered = number_rows(sources, [F.col("source").asc_nulls_last()], "number")
    index = ((F.col("number") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", F.get(F.lit(list(map(float, weights))), index).alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute how often to sample each document, for a budget of `budget_share` times total words.

    `weights` maps each `source` to a `weight`. The budget is allocated by weight, with each source
    capped at `max_repeats` times its word count and any shortfall redistributed to the others.
    Adds `size`, the document's word count; `source_size` and `target`, its source's available and
    target word counts; `repeats`, how many times it is sampled; and `finish_times`, its positions
    in the mix from 0 to about 1.

    Each source queues its documents for `max_repeats` epochs, reshuffled every epoch. An entry's
    virtual finish time is the source's cumulative word count divided by its target. All entries
    are range-sorted by finish time and truncated at the budget, so every prefix of the mix has the
    target proportions. Running totals are computed in blocks, so a source of any size is
    distributed across all tasks.

    Null is treated as a regular source. Sources without a positive weight and documents without
    words are never sampled. Ties go to the smaller id. Duplicate rows are queued as one entry with
    their combined size, so they are sampled together.
    """
    if budget_share < 0 or max_repeats < 1:
        raise ValueError("the budget must not be negative, and max_repeats at least 1")

    def build_annotations() -> DataFrame:
        size = word_count(text_or_empty()).alias("size")
        keyed_docs = docs.select(*identity_keys(), "source", _source_key(), size)
        doc_sizes = materialize(
            keyed_docs.groupBy(keyed_docs.columns).agg(F.sum("size").alias("words"))
        )
        targets, budget = _compute_source_targets(
            doc_sizes, weights, budget_share, max_repeats
        )
        schedule = materialize(_schedule_passes(doc_sizes, targets, max_repeats, seed))
        running_totals = running_total_in_order(
            schedule, "words", ["finish", *IDENTITY_COLUMNS, "queue"]
        )
        sampled = running_totals.filter(F.col("running") <= budget).groupBy(
            *IDENTITY_COLUMNS, "queue"
        )
        times_by_doc = sampled.agg(
            F.sort_array(F.collect_list("finish")).alias("times")
        )
        finish_times = F.coalesce("times", F.array())
        return (
            skew_aware_join(doc_sizes, targets, ["queue"])
            .join(times_by_doc, [*IDENTITY_COLUMNS, "queue"], "left")
            .select(
                *IDENTITY_COLUMNS,
                "source",
                "size",
                "source_size",
                "target",
                F.size(finish_times).alias("repeats"),
                finish_times.alias("finish_times"),
            )
        )

    return join_on_identity(
        docs,
        materialize_and_clean_up(docs.sparkSession, build_annotations),
        also_on=("source",),
    )


def _source_key() -> Column:
    """Encode `source` as a non-null join key named `queue`."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("queue")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_repeats: int
) -> tuple[DataFrame, float]:
    """Return each source's `source_size` and `target`, and the total budget in words.

    Uses water-filling: the words per unit of weight are increased until the shortfall from capped
    sources is covered.
    """
    source_weights = weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = doc_sizes.groupBy("queue").agg(F.sum("words").alias("source_size"))
    sources = sources.join(source_weights.filter("weight > 0"), "queue", "left").fillna(
        0.0, "weight"
    )
    sources, metrics = materialize_with_metrics(
        sources, words=F.sum("source_size"), weight=F.sum("weight")
    )
    budget = budget_share * (metrics["words"] or 0)

    weight = F.col("weight")
    limit = F.col("source_size") * max_repeats
    level = 0.0
    capped_words = 0
    uncapped_weight = metrics["weight"]
    while (
        uncapped_weight
        and (next_level := (budget - capped_words) / uncapped_weight) > level
    ):
        level = next_level
        is_capped = weight * level > limit
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, limit).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
    target = F.least(weight * level, limit.cast("double")).alias("target")
    return sources.select("queue", "source_size", target), budget


def _schedule_passes(
    doc_sizes: DataFrame, targets: DataFrame, num_epochs: int, seed: int
) -> DataFrame:
    """Return one row per document, source and epoch, with its virtual `finish` time."""
    epoch = F.explode(F.sequence(F.lit(1), F.lit(num_epochs))).alias("epoch")
    entries = doc_sizes.filter("words > 0").select(
        *IDENTITY_COLUMNS, "queue", "words", epoch
    )
    sort_keys = [
        "epoch",
        F.xxhash64(F.lit(seed), "epoch", *IDENTITY_COLUMNS),
        *IDENTITY_COLUMNS,
    ]
    running_totals = running_total_in_order(entries, "words", sort_keys, by=["queue"])
    with_targets = skew_aware_join(
        running_totals, targets.filter("target > 0"), ["queue"], "inner"
    )
    return with_targets.selectExpr(
        *IDENTITY_COLUMNS, "queue", "words", "running / target AS finish"
    )
