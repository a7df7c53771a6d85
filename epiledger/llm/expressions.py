"""Column expressions shared by the native text operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark otherwise re-evaluates an expression at each reference in a lambda, per array element.
    """
    return F.transform(F.array(value), body)[0]


def total(numbers: Column) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
