"""Window and array helpers for per-location time series.

These expect rows aggregated by `epiledger.operators.totals`, where a location's row count is
bounded by the number of calendar days rather than the number of reports.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from epiledger.functions.measures import non_negative


def date_ordered_window() -> WindowSpec:
    """Return a window partitioned by location and ordered by date."""
    return Window.partitionBy("location").orderBy(F.unix_date("report_date"))


def cumulative_window() -> WindowSpec:
    """Return a per-location window up to and including the current row."""
    return date_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def day_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-location window between two calendar-day offsets; negative ones look back."""
    return date_ordered_window().rangeBetween(start_offset, end_offset)


def trailing_week_window() -> WindowSpec:
    """Return a per-location window over the current day and the previous six calendar days."""
    return day_range_window(-6, 0)


def with_running_cases(daily: DataFrame) -> DataFrame:
    """Add `total_cases`, the location's running total including the current day."""
    return daily.withColumn("total_cases", F.sum("cases").over(cumulative_window()))


def lead_weeks(column: str, weeks: int = 1, per: Sequence[str] = ()) -> Column:
    """Return the value exactly `weeks` after the row's `week_start`, or null if there is none.

    `per` lists extra partition columns for locations with multiple series.
    """
    week_window = Window.partitionBy("location", *per).orderBy(
        F.unix_date("week_start")
    )
    return F.first(column).over(week_window.rangeBetween(7 * weeks, 7 * weeks))


def lag_weeks(column: str, weeks: int = 1, per: Sequence[str] = ()) -> Column:
    """Return the value exactly `weeks` before the row's `week_start`, or null if there is none."""
    return lead_weeks(column, -weeks, per)


def collect_sorted_series(*columns: Column | str) -> Column:
    """Aggregate a group's rows into an array of structs, ordered by the first column."""
    return F.sort_array(F.collect_list(F.struct(*columns)))


def dense_counts(index_column: str, count_column: str, length: int) -> Column:
    """Aggregate a group's counts into an array by index; missing and negative counts become 0."""
    counts = F.map_from_entries(F.collect_list(F.struct(index_column, count_column)))
    indices = F.sequence(F.lit(0), F.lit(length - 1))
    zeros = F.map_from_arrays(indices, F.array_repeat(F.lit(0), length))
    return F.map_values(
        F.map_zip_with(zeros, counts, lambda _index, _zero, n: non_negative(n))
    )
