"""Skew-aware lookup joins and key-based filters for large DataFrames."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# Broadcast threshold: this many IDs take at most tens of megabytes.
FEW_KEYS = 500_000
# Bloom filter size in 64-bit words, regardless of key count; the filter is also broadcast.
_FILTER_WORDS = 500_000
# Parquet evaluates every OR branch against every page, so limit the number of branches.
_MAX_OR_PREDICATES = 48
# Search this many of the lowest keys for gaps; a single range covers all remaining keys.
_MAX_INSPECTED_KEYS = 10_000


def skew_aware_join(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like `rows.join(lookup_df, key, how)`, but let a hot key be split across tasks.

    Adaptive query execution (AQE) broadcasts a small lookup table and otherwise splits skewed
    partitions, but only if both sides of the join come directly from a shuffle. A table just
    grouped by the join key would reuse its partitioning, leaving a hot key's rows in one task.
    Wrapping its key in a no-op expression forces a separate shuffle.
    """
    rekeyed = lookup_df.withColumns({name: F.least(name, name) for name in key})
    return rows.join(rekeyed, list(key), how)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, count: int) -> DataFrame:
    """Return a superset of the rows matching `keys`, where `count` is the number of keys.

    A small key set is applied as a broadcast semi join, so unmatched rows are never shuffled.
    Otherwise all rows are returned, and filtering is left to the caller's join.
    """
    if count > FEW_KEYS:
        return rows
    return rows.join(F.broadcast(keys), keys.columns, "left_semi")


def split_by_candidate_keys(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches, using a Bloom filter of `keys`.

    Neither output is shuffled. The false positive rate grows with the number of keys.
    """
    if rows.select(*keys.columns).dtypes != keys.dtypes:
        # Equal values of different types have different hashes.
        return rows, rows.limit(0)
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(key_hash, _FILTER_WORDS)
    one = F.lit(1).cast("long")
    bit_positions = [
        F.pmod(F.shiftright(key_hash, shift), 64).cast("int") for shift in (40, 46, 52)
    ]
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_match = F.zeroifnull("_bits").bitwiseAND(mask) == mask

    def filter_rows(how: str, condition: Column) -> DataFrame:
        joined = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), how)
        return joined.filter(condition).drop(*bloom_filter.columns)

    # If there are no keys, AQE eliminates the inner join before its rows are read.
    return filter_rows("inner", might_match), filter_rows("left", ~might_match)


def key_pruning_predicate(keys: DataFrame) -> Column:
    """Build a page-pruning predicate that matches a superset of the single-column `keys`.

    It excludes values above the maximum key and gaps among the lowest keys, which are the outliers
    when keys increase over time. Integer keys use the widest gaps; other types use the first gaps.
    """
    [name] = keys.columns
    is_integral = isinstance(keys.schema[name].dataType, IntegralType)
    max_keys = _MAX_INSPECTED_KEYS if is_integral else _MAX_OR_PREDICATES
    ranges = [
        (key, key) for (key,) in keys.dropna().distinct().orderBy(name).take(max_keys)
    ]
    if len(ranges) == max_keys:
        ranges[-1] = (ranges[-1][0], keys.agg(F.max(name)).first()[0])
    if is_integral:
        return range_pruning_predicate(name, ranges)
    return reduce(operator.or_, starmap(F.col(name).between, ranges), F.lit(False))


def range_pruning_predicate(name: str, ranges: Iterable[tuple[int, int]]) -> Column:
    """Like `key_pruning_predicate`, for inclusive integer ranges; prunes only the widest gaps."""
    sorted_ranges = sorted((low, max(low, high)) for low, high in ranges)
    if not sorted_ranges:
        return F.lit(False)
    gaps, max_high = [], sorted_ranges[0][1]
    for low, high in sorted_ranges:
        if low > max_high + 1:
            gaps.append((max_high, low))
        max_high = max(max_high, high)
    widest = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_OR_PREDICATES - 1]
    bounds = [
        sorted_ranges[0][0],
        *(bound for gap in sorted(widest) for bound in gap),
        max_high,
    ]
    return reduce(operator.or_, map(F.col(name).between, bounds[::2], bounds[1::2]))
