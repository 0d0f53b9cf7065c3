"""Percentile ranks for a column of positive integers.

A percentile rounded to one decimal has only 1,000 steps, regardless of row count. The distribution
can therefore be reduced to the thresholds at which the percentile increases. Ranking a row is a
lookup in that list, so the rows being ranked need no sort or join.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskloom.functions.numbers import rounded_ratio
from deskloom.operators.ordering import running_total

STEPS = 1000


@dataclass(frozen=True)
class PercentileScale:
    """Percentile lookup table. `steps` maps each bucket's lower bound to its percentile."""

    steps: Mapping[int, float]

    def rank(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the percentile rank of `value` (0.0 to 100.0) as `output_col`, preserving nulls."""
        thresholds = sorted(self.steps)
        splits = [-math.inf, 0, *thresholds, math.inf]
        percentiles = _double_array_literal(
            [0.0, 0.0, *map(self.steps.get, thresholds)]
        )
        bucketizer = Bucketizer(splits=splits, inputCol="_value", outputCol="_step")
        bucketed = bucketizer.transform(df.withColumn("_value", value))
        percentile = F.get(percentiles, F.col("_step").cast("int"))
        return bucketed.withColumn(output_col, percentile).drop("_value", "_step")


def compute_exact_scale(df: DataFrame, column: str) -> PercentileScale:
    """Build a scale from the cumulative distribution of non-null values, rounded half-even."""
    value = F.col(column)
    histogram = df.filter(value.isNotNull()).groupBy(column).count()
    # Blocking by square root keeps both block size and block count near sqrt(value range).
    cumulative = running_total(histogram, "count", column, F.floor(F.sqrt(value)))
    tenths = rounded_ratio(F.col("running") * STEPS, F.col("total"))
    thresholds = cumulative.groupBy(tenths).agg(F.min(column)).collect()
    return PercentileScale({threshold: step / 10 for step, threshold in thresholds})


def compute_approx_scale(
    df: DataFrame, column: str, rank_error: float = 0.0005
) -> PercentileScale:
    """Build a scale from a quantile sketch, accurate to 0.1 points plus the sketch's rank error."""
    probabilities = _double_array_literal(
        [step / STEPS for step in range(1, STEPS + 1)]
    )
    quantiles = df.agg(
        F.percentile_approx(column, probabilities, int(1 / rank_error))
    ).first()[0]
    return PercentileScale(
        {value: step / 10 for step, value in enumerate(quantiles or (), 1)}
    )


def _double_array_literal(values: Sequence[float]) -> Column:
    """Build a constant array from one JSON string; `lit` would add a plan node per element."""
    return F.from_json(F.lit(json.dumps(values)), "array<double>")
