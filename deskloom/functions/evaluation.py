"""Helpers for avoiding redundant expression evaluation in Spark."""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Spark's subexpression elimination does not apply inside conditional branches or higher-order
    function lambdas. Wrapping the value in a one-element array binds it to a lambda variable.
    """
    return F.get(F.transform(F.array(value), func), 0)


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, the optimizer can use this predicate."""
    return reduce(operator.and_, map(F.isnotnull, columns))
