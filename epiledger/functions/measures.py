"""Aggregate and rate expressions with the null handling shared by all reports."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLION = 1_000_000.0

# Constants for the normal tail approximation in Abramowitz and Stegun, formula 26.2.17.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 for a group with no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def total_where(condition: Column, column: str) -> Column:
    """Sum a column over the rows that match a condition, defaulting to 0."""
    return total(F.when(condition, F.col(column)))


def per_million(count: Column | str, population: Column | str = "population") -> Column:
    """Return the count per million inhabitants, or null if the population is null or zero."""
    return F.try_divide(count, population) * MILLION


def ratio_to_positive(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or null if the denominator is not positive."""
    return F.try_divide(numerator, F.when(denominator > 0, denominator))


def non_negative(column: Column | str) -> Column:
    """Replace negative and null values with 0."""
    return F.greatest(column, F.lit(0))


def median_of(array_column: str) -> Column:
    """Return the median of an array column, averaging the middle two values for even lengths."""
    sorted_values = F.sort_array(array_column)
    size = F.size(array_column)
    lower, upper = (
        F.get(sorted_values, F.shiftright(size - offset, 1)) for offset in (1, 0)
    )
    return lower / 2 + upper / 2


def normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF to within 1e-7."""
    t = 1 / (1 + _TAIL_SCALE * F.abs(z))
    series = sum(
        coefficient * t**power
        for power, coefficient in enumerate(_TAIL_COEFFICIENTS, 1)
    )
    tail = series * F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
    return F.when(z < 0, tail).otherwise(1 - tail)
