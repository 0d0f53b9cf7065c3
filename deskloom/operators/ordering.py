"""Scalable row numbering and running totals.

A plain window function sends a whole group, or the whole table, to one task. These operators
split the sort order into blocks, process them independently, and combine only one summary row
per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskloom.functions.evaluation import all_not_null
from deskloom.sources.workspace import materialize


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    by: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as `output_col`, and the group size as `size` if given.

    Groups of any size are distributed evenly across tasks. The `by` columns must not be null.
    """
    sorted_df = _range_sort(df, *by, *order_by)
    block_stats = sorted_df.groupBy(*by, "_block").agg(
        F.count("*").alias("_rows"), F.max("_position").alias("_last")
    )
    window = Window.partitionBy(*by)
    offset = F.sum("_rows").over(window.orderBy("_block")) - F.col("_last")
    offsets = block_stats.withColumns(
        {"_shift": offset, "_size": F.sum("_rows").over(window)}
    )
    row_number = (F.col("_position") + F.col("_shift")).alias(output_col)
    new_cols = [row_number, F.col("_size").alias(size)] if size else [row_number]
    return sorted_df.join(offsets, [*by, "_block"]).select(*df.columns, *new_cols)


def running_total(
    df: DataFrame, value_col: str, order_by: str, block: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Add the cumulative sum of `value_col` as `running` and the group total as `total`.

    `block` must be non-decreasing in `order_by`, for example the date of a timestamp.
    Neither `block` nor the `by` columns may be null.
    """
    # Apply the join's implied null filter up front so both sides match and can reuse their input.
    blocked_df = df.withColumn("_block", block).filter(all_not_null(*by, "_block"))
    window = Window.partitionBy(*by)
    offsets = (
        blocked_df.groupBy(*by, "_block")
        .agg(F.sum(value_col).alias("_sum"))
        .select(
            *by,
            "_block",
            (F.sum("_sum").over(window.orderBy("_block")) - F.col("_sum")).alias(
                "_before"
            ),
            F.sum("_sum").over(window).alias("total"),
        )
    )
    block_cumsum = F.sum(value_col).over(
        Window.partitionBy(*by, "_block").orderBy(order_by)
    )
    return (
        blocked_df.withColumn("running", block_cumsum)
        .join(offsets, [*by, "_block"])
        .withColumn("running", F.col("running") + F.col("_before"))
        .drop("_block", "_before")
    )


def running_total_in_order(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `running_total` over range partitions, for sort orders with no natural blocks."""
    sorted_df = _range_sort(df, *by, *order_by)
    return running_total(sorted_df, value_col, "_position", F.col("_block"), by).drop(
        "_position"
    )


def _range_sort(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort the rows and add the partition ID as `_block` and an increasing ID as `_position`.

    Spark picks range boundaries by sampling. The result is materialized because recomputing the
    sample could change those boundaries.
    """
    position_cols = {
        "_block": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(position_cols))
