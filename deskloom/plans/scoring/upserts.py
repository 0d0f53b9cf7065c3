"""Upsert a log of saved results into a keyed table, with one commit per month."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskloom.functions.times import truncate_to_month
from deskloom.operators.latest import get_latest_records
from deskloom.plans.current import resolve_derived_columns
from deskloom.sources.batch_table import BatchTable
from deskloom.sources.tables import SCHEMAS
from deskloom.sources.workspace import (
    observe_metrics,
    new_scratch_folder,
    scratch_scope,
)

_SCHEMA = f"{SCHEMAS['ticket_results']}, replaces boolean, classified_change int"


def monthly_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the keyed table. Rows include change metadata, so commits double as a change log."""
    return BatchTable(spark, path, _SCHEMA, key=["ticket_id"])


def upsert_by_month(updates: DataFrame, table: BatchTable) -> None:
    """Upsert the results that are newer than their ticket's stored row, oldest month first.

    All months are staged in one pass, then committed one by one by moving their partition folders.
    On restart, committed months have no newer rows, so only the remaining months are applied.
    """
    with scratch_scope():
        staging = new_scratch_folder(table.spark, table.path)
        changes, observation = observe_metrics(
            _compute_changes(updates, table.read()), months=F.collect_set("month")
        )
        changes.write.partitionBy("month").parquet(f"{staging.path}/months")
        for month in sorted(observation.get["months"]):
            table.commit(partial(staging.hand_over, f"months/month={month}"), "delta")


def commit_ledger(table: BatchTable) -> DataFrame:
    """Return each monthly commit's inserted and replaced counts and the resulting table size."""
    commits = table.read_batches(
        [batch for batch in table.batches if batch.kind == "delta"]
    )
    monthly_counts = commits.groupBy(
        truncate_to_month("saved_at").alias("batch_month")
    ).agg(
        F.count_if(~F.col("replaces")).alias("inserted"),
        F.count_if("replaces").alias("replaced"),
        F.sum("classified_change").alias("classified_change"),
    )
    cumulative_window = Window.orderBy("batch_month")
    running_totals = {
        "table_rows": F.sum("inserted").over(cumulative_window),
        "classified_rows": F.sum("classified_change").over(cumulative_window),
    }
    return monthly_counts.withColumns(running_totals).drop("classified_change")


def _compute_changes(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest new result per ticket and month, compared with the row it replaces."""
    classified = resolve_derived_columns("classified")[0].cast("int")
    stored = stored.select(
        "ticket_id",
        F.col("saved_at").alias("stored_at"),
        classified.alias("stored_classified"),
    )
    monthly_latest = get_latest_records(
        updates.withColumn("month", truncate_to_month("saved_at")),
        ["ticket_id", "month"],
        "saved_at",
    )
    newer = monthly_latest.join(stored, "ticket_id", "left").filter(
        "stored_at IS NULL OR saved_at > stored_at"
    )
    prev_classified = F.lag(classified).over(
        Window.partitionBy("ticket_id").orderBy("month")
    )
    return newer.withColumn(
        "before", F.coalesce(prev_classified, "stored_classified")
    ).select(
        *monthly_latest.columns,
        F.isnotnull("before").alias("replaces"),
        (classified - F.zeroifnull("before")).alias("classified_change"),
    )
