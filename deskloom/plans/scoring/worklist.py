"""Select and fetch the tickets to score in a run."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskloom.functions.scores import PERCENTILE
from deskloom.functions.times import duration_seconds
from deskloom.operators import lookup
from deskloom.operators.percentiles import PercentileScale
from deskloom.plans.current import current_tickets, resolve_derived_columns

STATES = ("done", "skipped", "retry", "fresh")


def build_worklist(
    tickets: DataFrame, results: DataFrame, is_finished: Column | None = None
) -> DataFrame:
    """Return each current ticket's `state`, `seconds`, saved result count and last save time.

    The first matching state applies: `done` if the latest result satisfies `is_finished` (default:
    classified), `skipped` if the transcript is blank, `retry` if a result exists, else `fresh`.
    """
    is_finished = (
        resolve_derived_columns("classified")[0] if is_finished is None else is_finished
    )
    result_stats = (
        results.select("ticket_id", "saved_at", is_finished.alias("finished"))
        .distinct()
        .groupBy("ticket_id")
        .agg(
            F.max_by("finished", "saved_at").alias("finished"),
            F.count("*").alias("saves"),
            F.max("saved_at").alias("last_saved_at"),
        )
    )
    state = (
        F.when(F.col("finished"), "done")
        .when(~F.col("has_transcript"), "skipped")
        .when(F.isnotnull("saves"), "retry")
        .otherwise("fresh")
    )
    joined = current_tickets(tickets, "has_transcript", "seconds").join(
        result_stats, "ticket_id", "left"
    )
    return joined.select(
        "ticket_id",
        "exported_at",
        "seconds",
        state.alias("state"),
        F.zeroifnull("saves").alias("saves"),
        "last_saved_at",
    )


def state_counts() -> dict[str, Column]:
    """Return aggregate expressions that count a worklist's tickets by state."""
    return {state: F.count_if(F.col("state") == state) for state in STATES}


def next_unfinished(states: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` tickets not yet `done`, oldest export first, with a `run_order`."""
    sort_columns = ["exported_at", "ticket_id"]
    selected = states.filter("state <> 'done'").orderBy(*sort_columns).limit(limit)
    return selected.withColumn(
        "run_order", F.row_number().over(Window.orderBy(*sort_columns))
    )


def queued_tickets(
    tickets: DataFrame, queue: DataFrame, size: int, scale: PercentileScale
) -> DataFrame:
    """Join the queue of `size` tickets to their latest records and add the speed percentile."""
    ids = queue.select("ticket_id")
    is_small_queue = size <= lookup.FEW_KEYS
    candidates = (
        lookup.prefilter_by_keys(tickets, ids, size)
        if is_small_queue
        else lookup.split_by_candidate_keys(tickets, ids)[0]
    )
    queued = current_tickets(candidates).join(queue, "ticket_id")
    return scale.rank(queued, duration_seconds("ttc"), PERCENTILE)
