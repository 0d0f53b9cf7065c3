"""Exact integer arithmetic that avoids floating-point errors when rounding ties."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two non-negative integers, rounding half-even to an integer."""
    shifted = 2 * numerator + denominator
    half_up = F.call_function("div", shifted, 2 * denominator)
    tie_rounded_to_odd = shifted % (4 * denominator) == 2 * denominator
    return half_up - tie_rounded_to_odd.cast("long")
