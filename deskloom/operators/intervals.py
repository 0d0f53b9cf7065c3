"""Point-in-interval joins that avoid a cross product of points and time intervals.

Both operators take `points` with the columns `by` and `at`, and `intervals` with `by`, `opens`
(inclusive) and `closes` (exclusive). Groups with few rows on every day use a range join binned by
day, which shuffles each row once. That join would be quadratic in a dense period, so skewed groups
use algorithms that avoid pairing rows: they need more shuffles, but run in O(n log n).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskloom.functions.evaluation import all_not_null
from deskloom.operators.latest import top_n_per_key
from deskloom.operators.lookup import split_by_candidate_keys
from deskloom.operators.ordering import running_total

# Intervals up to this length are exploded to every day; longer ones only to days with points.
_MAX_SHORT_INTERVAL_DAYS = 31
# A day with up to this many points and intervals combined yields at most 16 pairs per row.
_SKEW_THRESHOLD_ROWS = 64


def count_covering(
    points: DataFrame, intervals: DataFrame, by: Sequence[str], distinct: bool = False
) -> DataFrame:
    """Return each distinct point with the number of intervals that cover it in `covering`.

    If `distinct` is set, intervals that are equal in all columns are counted once.
    """
    points = _with_day(points, by)
    (skewed_points, regular_points), (skewed, regular) = _split_by_skew(
        points, _drop_empty_intervals(intervals), by
    )
    if distinct:
        interval = F.when(F.isnotnull("opens"), F.struct(*intervals.drop(*by).columns))
        skewed = skewed.distinct()
        covering = F.size(F.collect_set(interval)).cast("long")
    else:
        regular_points = regular_points.distinct()
        covering = F.count("opens")
    joined = _join_by_day(
        regular_points, regular, by, "left", covering.alias("covering")
    )
    return joined.unionByName(_count_by_sweep(skewed_points, skewed, by))


def first_covering(
    points: DataFrame, intervals: DataFrame, by: Sequence[str], keep: int
) -> DataFrame:
    """Return each covered point with its intervals' `keep` smallest `entry` values in `entries`."""
    intervals = _drop_empty_intervals(intervals).select(*by, "opens", "closes", "entry")
    (skewed_points, regular_points), (skewed, regular) = _split_by_skew(
        _with_day(points, by), intervals, by
    )
    entries = F.collect_set(F.struct("entry", "opens", "closes"))["entry"]
    top_entries = F.slice(F.sort_array(F.array_compact(entries)), 1, keep).alias(
        "entries"
    )
    joined = _join_by_day(regular_points, regular, by, "inner", top_entries)
    return joined.unionByName(
        _first_by_blocks(skewed_points.distinct(), skewed, by, keep)
    )


def _with_day(points: DataFrame, by: Sequence[str]) -> DataFrame:
    dated = points.select(*by, "at", F.to_date("at").alias("day"))
    return dated.filter(all_not_null(*dated.columns))


def _split_by_skew(
    points: DataFrame, intervals: DataFrame, by: Sequence[str]
) -> list[tuple[DataFrame, DataFrame]]:
    """Split both inputs consistently into (skewed, regular) groups.

    A group is skewed if any day exceeds the row threshold or it has a long interval.
    """
    interval_days = intervals.select(
        *by, F.explode_outer(_days_if_short()).alias("day")
    )
    daily_counts = (
        interval_days.unionByName(points.drop("at")).groupBy(*by, "day").count()
    )
    skewed_keys = daily_counts.filter(
        F.isnull("day") | (F.col("count") > _SKEW_THRESHOLD_ROWS)
    ).select(*by)
    # Cast the keys to common types so that both inputs are split the same way.
    key_casts = {
        key.name: F.col(key.name).cast(key.dataType) for key in skewed_keys.schema
    }
    return [
        split_by_candidate_keys(df.withColumns(key_casts), skewed_keys)
        for df in (points, intervals)
    ]


def _join_by_day(
    points: DataFrame,
    intervals: DataFrame,
    by: Sequence[str],
    how: str,
    aggregate: Column,
) -> DataFrame:
    """Aggregate the short intervals that cover each distinct point."""
    exploded = intervals.withColumn("day", F.explode(_days_if_short()))
    point_cols = [F.col(f"point.{name}") for name in (*by, "day", "at")]
    same_day = [
        F.col(f"point.{name}") == F.col(f"copy.{name}") for name in (*by, "day")
    ]
    covers = F.expr("opens <= point.at AND point.at < closes")
    pairs = points.alias("point").join(exploded.alias("copy"), [*same_day, covers], how)
    # Including the day in the grouping keys avoids an extra shuffle.
    return pairs.groupBy(*point_cols).agg(aggregate).drop("day")


def _count_by_sweep(
    points: DataFrame, intervals: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count covering intervals with a sweep line: +1 where one opens and -1 where it closes."""

    def make_event(time_col: str, delta: int) -> Column:
        return F.struct(F.col(time_col).alias("at"), F.lit(delta).alias("step"))

    endpoints = F.inline(F.array(make_event("opens", 1), make_event("closes", -1)))
    events = intervals.select(*by, endpoints)
    deltas = (
        events.unionByName(points.select(*by, "at", F.lit(0).alias("step")))
        .groupBy(*by, "at")
        .agg(
            F.sum("step").alias("change"),
            F.bool_or(F.col("step") == 0).alias("is_point"),
        )
    )
    totals = running_total(deltas, "change", "at", F.to_date("at"), by)
    return totals.filter("is_point").select(
        *by, "at", F.col("running").alias("covering")
    )


def _first_by_blocks(
    points: DataFrame, intervals: DataFrame, by: Sequence[str], keep: int
) -> DataFrame:
    """Find each distinct point's smallest entries with a segment tree, which scales to dense days.

    Each day's distinct points are indexed in time order, so an interval covers a range of indices.
    The range is split into aligned blocks of 1, 2, 4, ... points. Each block keeps only its `keep`
    smallest entries, and each point is joined to the one block of each size that contains it.
    """
    day_keys = [*by, "day"]
    candidates = top_n_per_key(
        intervals.distinct(), [*by, "opens", "closes"], ["entry"], keep, "_place"
    )
    ranges = _covered_point_ranges(
        points, _explode_by_day(candidates.drop("_place"), points, by), day_keys
    )

    # Only indexing needs a day in one partition; spread a dense day's ranges over all tasks.
    blocks = _ranges_to_blocks(ranges.repartition("entry"))
    block_keys = [*day_keys, "level", "index"]
    # Unlike an aggregation, a window leaves the blocks sorted, which saves a sort in the join.
    block_entries = (
        top_n_per_key(blocks, block_keys, ["entry"], keep, "_place")
        .withColumn(
            "entries", F.collect_list("entry").over(Window.partitionBy(*block_keys))
        )
        .filter("_place = 1")
        .select(*block_keys, "entries")
    )
    top_entries = F.slice(F.sort_array(F.flatten(F.collect_list("entries"))), 1, keep)
    joined = _points_to_blocks(points, day_keys).join(block_entries, block_keys)
    return joined.groupBy(*by, "at").agg(top_entries.alias("entries"))


def _drop_empty_intervals(intervals: DataFrame) -> DataFrame:
    return intervals.filter("opens < closes")


def _is_short() -> Column:
    return (
        F.datediff(F.to_date("closes"), F.to_date("opens")) <= _MAX_SHORT_INTERVAL_DAYS
    )


def _days_if_short() -> Column:
    return F.when(_is_short(), F.sequence(F.to_date("opens"), F.to_date("closes")))


def _explode_by_day(
    intervals: DataFrame, points: DataFrame, by: Sequence[str]
) -> DataFrame:
    short = intervals.filter(_is_short()).withColumn("day", F.explode(_days_if_short()))
    days = points.select(*by, "day").distinct()
    in_range = F.col("day").between(F.to_date("opens"), F.to_date("closes"))
    return short.unionByName(
        intervals.filter(~_is_short()).join(days, list(by)).filter(in_range)
    )


def _covered_point_ranges(
    points: DataFrame, intervals: DataFrame, day_keys: Sequence[str]
) -> DataFrame:
    """Map each interval to the point indices `[first, end)` it covers, dropping empty ranges."""

    def count_points_before(bound_col: str) -> Column:
        window = Window.partitionBy(*day_keys).orderBy(
            F.coalesce(bound_col, "at"), F.isnotnull("at")
        )
        return F.count("at").over(window.rowsBetween(Window.unboundedPreceding, 0))

    timeline = intervals.unionByName(points, allowMissingColumns=True)
    ranges = timeline.select(
        *day_keys,
        "entry",
        count_points_before("opens").alias("first"),
        count_points_before("closes").alias("end"),
    )
    return ranges.filter("first < end")


def _block_levels(num_points: Column) -> Column:
    """Generate one row per `level` with `2 ** level <= num_points`."""
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(num_points)) - 1))


def _ranges_to_blocks(ranges: DataFrame) -> DataFrame:
    """Decompose each range into maximal aligned power-of-two blocks, at most two per level."""
    low = F.expr("shiftright(first - 1, level) + 1")
    high = F.expr("shiftright(end, level) - 1")
    boundary_blocks = F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 0, high))
    return (
        ranges.withColumn("level", _block_levels(F.col("end") - F.col("first")))
        .filter(low <= high)
        .withColumn("index", F.explode(boundary_blocks))
        .filter(F.isnotnull("index"))
    )


def _points_to_blocks(points: DataFrame, day_keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*day_keys).orderBy("at")
    full_day_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = points.withColumns(
        {
            "number": F.row_number().over(window) - 1,
            "points": F.count("*").over(full_day_window),
        }
    )
    levels = numbered.withColumn("level", _block_levels(F.col("points")))
    return levels.select(
        *day_keys, "at", "level", F.expr("bigint(shiftright(number, level)) AS index")
    )
