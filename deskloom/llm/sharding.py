"""Range-partition documents into balanced shards, using sampled splitters to find quantiles."""

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskloom.llm.corpus import text_or_empty
from deskloom.operators.ordering import number_rows
from deskloom.sources.workspace import materialize_with_metrics, scratch_scope

# A key packs the group hash (high bits) and ID hash (low bits), and fits exactly in a double.
_GROUPS, _MEMBERS = 2**32, 2**20


def stored_size() -> Column:
    """Return a document's size in a shard: its UTF-8 byte length plus one separator byte."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    shards: int,
    size: Column | None = None,
    group: Column | None = None,
    tolerance: float = 0.04,
    samples_per_shard: int = 256,
) -> DataFrame:
    """Add each row's zero-based `shard` and its consecutive, zero-based `slot` within that shard.

    Rows are sorted by a hash of `group` (the text by default), which also randomises their order.
    Shard boundaries fall where the cumulative `size` reaches a multiple of the target shard size.
    Each boundary is off by at most `tolerance` times that size, unless a single document straddles
    it. A group stays in one shard unless that would exceed the tolerance; then it is split by ID.

    Duplicate rows get the same shard but distinct slots. Small inputs may leave some shards empty.
    The result does not depend on how the input is partitioned.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    size = stored_size() if size is None else size
    group = F.xxhash64(text_or_empty()) if group is None else group
    key = F.pmod(F.xxhash64(group), _GROUPS) * _MEMBERS + F.pmod(
        F.xxhash64("doc_id"), _MEMBERS
    )
    sizes = docs.select(key.alias("key"), size.alias("size"))
    boundaries = _compute_shard_boundaries(
        sizes, shards, tolerance, shards * samples_per_shard
    )

    row = F.struct("*").dropFields("shard", "slot").alias("row")
    bucketed = _with_range_index(
        docs.select(row, key.alias("key"), group.alias("group")), boundaries
    )
    numbered = number_rows(
        bucketed, ["key", "row.doc_id", "group"], "number", by=["range"]
    )
    return numbered.selectExpr("row.*", "range AS shard", "number - 1 AS slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard and sorted by slot. A shard may span multiple files."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


@scratch_scope()
def _compute_shard_boundaries(
    sizes: DataFrame, shards: int, tolerance: float, samples: int
) -> np.ndarray:
    """Return the start key of every shard except the first.

    Sampled keys split the key space into ranges, whose exact sizes are then computed. A range with
    a target quantile too far from both of its ends is oversized, and is resampled and split again.
    """
    sizes, totals = materialize_with_metrics(sizes, size=F.sum("size"))
    target_size = (totals["size"] or 0) / shards
    quantiles = target_size * np.arange(1, shards)
    splitters = _splitters_around_groups(
        _sample_keys(sizes, samples / max(target_size * shards, 1), seed=0)
    )
    while True:
        bucketed = _with_range_index(sizes, splitters)
        range_sizes, min_keys, max_keys = np.zeros((3, len(splitters) + 1), np.int64)
        range_stats = bucketed.groupBy("range").agg(
            F.sum("size"), F.min("key"), F.max("key")
        )
        for range_index, *stats in range_stats.fillna(0).collect():
            range_sizes[range_index], min_keys[range_index], max_keys[range_index] = (
                stats
            )

        cumulative_sizes = range_sizes.cumsum()
        quantile_ranges = cumulative_sizes.searchsorted(quantiles)
        upper_error = cumulative_sizes[quantile_ranges] - quantiles
        lower_error = range_sizes[quantile_ranges] - upper_error
        exceeds_tolerance = (
            np.minimum(upper_error, lower_error) > tolerance * target_size
        )
        oversized_ranges = np.unique(
            quantile_ranges[
                exceeds_tolerance
                & (min_keys[quantile_ranges] < max_keys[quantile_ranges])
            ]
        )
        if not len(oversized_ranges):
            edges = np.concatenate(([0], splitters, [_GROUPS * _MEMBERS]))
            return _make_strictly_increasing(
                edges[quantile_ranges + (upper_error <= lower_error)]
            )

        rows_to_resample = bucketed.filter(
            F.col("range").isin(oversized_ranges.tolist())
        )
        sampled_keys = _sample_keys(
            rows_to_resample,
            samples / int(range_sizes[oversized_ranges].sum()),
            seed=len(splitters),
        )
        keys = np.concatenate((sampled_keys, max_keys[oversized_ranges]))
        is_single_group = (min_keys // _MEMBERS == max_keys // _MEMBERS)[
            splitters.searchsorted(keys, "right")
        ]
        new_splitters = np.concatenate(
            (keys[is_single_group], _splitters_around_groups(keys[~is_single_group]))
        )
        splitters = np.union1d(splitters, new_splitters)


def _sample_keys(sizes: DataFrame, rate: float, seed: int) -> np.ndarray:
    """Sample each row with probability `rate` times its size, and return the distinct keys."""
    uniform_hash = F.pmod(F.xxhash64("key", F.lit(seed)), 2**53) / 2**53
    sampled = sizes.filter(uniform_hash < F.col("size") * rate).select("key").distinct()
    return np.array([row.key for row in sampled.collect()], np.int64)


def _splitters_around_groups(keys: np.ndarray) -> np.ndarray:
    """Return splitters at the start and exclusive end of each key's group."""
    starts = keys - keys % _MEMBERS
    return np.union1d(starts, starts + _MEMBERS)


def _make_strictly_increasing(keys: np.ndarray) -> np.ndarray:
    indices = np.arange(len(keys))
    return np.maximum.accumulate(keys - indices) + indices


def _with_range_index(df: DataFrame, splitters: np.ndarray) -> DataFrame:
    """Add `range`, the number of splitters at or below the row's `key`, using binary search."""
    splits = [-np.inf, *map(float, splitters), 2.0 * _GROUPS * _MEMBERS, np.inf]
    bucketed = Bucketizer(splits=splits, inputCol="key", outputCol="range").transform(
        df
    )
    return bucketed.select(
        *df.columns, F.col("range").cast("int").alias("range", metadata={})
    )
