"""Outbreak dynamics: doubling time, high incidence, reproduction number and case-to-death lag."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiledger.functions.measures import MILLION, non_negative, per_million
from epiledger.operators.population import populated_places
from epiledger.operators.series import (
    date_ordered_window,
    cumulative_window,
    trailing_week_window,
    with_running_cases,
)
from epiledger.operators.totals import case_series, daily_totals_series

# Relative infectiousness of a case 1 to 7 days after it is reported.
GENERATION_WEIGHTS = (1, 2, 3, 4, 3, 2, 1)


def doubling_time(reports: DataFrame) -> DataFrame:
    """For each day with a positive total, find the last earlier day with at most half that total.

    Corrections can lower the total, so each series is split into non-decreasing segments. Within a
    segment, ordering by total matches ordering by date, so sorting lookup rows in with the data
    rows finds the last day at or below each target. Each day searches its own segment and all
    earlier ones, so cost scales with the number of corrections instead of being quadratic in days.
    """
    daily = with_running_cases(case_series(reports)).withColumn(
        "own_stretch", F.count_if(F.col("cases") < 0).over(cumulative_window())
    )
    is_lookup = F.col("asks")
    segment = F.col("own_stretch")
    total = F.col("total_cases")
    exploded = (
        daily.withColumn("asks", F.explode(F.array(F.lit(False), F.lit(True))))
        .filter(~is_lookup | (total > 0))
        .withColumn(
            "stretch",
            F.explode(F.sequence(F.when(is_lookup, 0).otherwise(segment), segment)),
        )
        .withColumn("level", F.when(is_lookup, F.shiftright(total, 1)).otherwise(total))
    )
    level_window = (
        Window.partitionBy("location", "stretch")
        .orderBy("level", "asks")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        exploded.withColumn(
            "found", F.max(F.when(~is_lookup, F.col("report_date"))).over(level_window)
        )
        .filter(is_lookup)
        .groupBy("location", "report_date", "total_cases")
        .agg(F.max("found").alias("half_date"))
        .withColumn("doubling_days", F.datediff("report_date", "half_date"))
    )


def high_incidence_episodes(
    reports: DataFrame, register: DataFrame, threshold: float = 500, span_days: int = 14
) -> DataFrame:
    """Find periods where the trailing `span_days` case count is at least `threshold` per million.

    `ongoing` is true if the episode extends to the location's last reported day.
    """
    intervals = _trailing_count_intervals(case_series(reports), span_days)
    is_high = F.col("count") * MILLION >= F.col("population") * threshold
    return (
        intervals.join(populated_places(register), "location")
        .withColumn("episode", F.count_if(~is_high).over(cumulative_window()))
        .filter(is_high)
        .groupBy("location", "episode")
        .agg(
            F.min("report_date").alias("start_date"),
            F.max("until").alias("end_date"),
            F.max(per_million("count")).alias("peak_per_million"),
            F.bool_or(F.col("until") == F.col("last_day")).alias("ongoing"),
        )
        .drop("episode")
    )


def _trailing_count_intervals(daily: DataFrame, span_days: int) -> DataFrame:
    """Return the intervals, from `report_date` to `until`, with a constant trailing case `count`.

    The count changes only when a reported day enters or leaves the window, so date gaps are not
    filled and an outlier date that is years off adds only two rows.
    """
    day, cases = F.col("report_date"), F.col("cases")
    window_deltas = F.stack(F.lit(2), day, cases, F.date_add(day, span_days), -cases)
    changes = (
        daily.withColumn("last_day", F.max(day).over(Window.partitionBy("location")))
        .select("location", "last_day", window_deltas.alias("report_date", "change"))
        .filter(day <= F.col("last_day"))
        .groupBy("location", "last_day", "report_date")
        .agg(F.sum("change").alias("change"))
    )
    end_date = F.coalesce(
        F.date_sub(F.lead(day).over(date_ordered_window()), 1), "last_day"
    )
    return changes.withColumns(
        {"count": F.sum("change").over(cumulative_window()), "until": end_date}
    )


def reproduction_number(
    reports: DataFrame, weights: Sequence[int] = GENERATION_WEIGHTS
) -> DataFrame:
    """Estimate R for each reported day as the trailing week's cases over its infection pressure.

    Daily pressure is the weighted mean of the preceding days' cases; negative and missing counts
    are treated as 0. The weekly sum is computed by convolving the weights with a seven-day window.
    """
    week_weights = np.convolve(weights, np.ones(7, int)).tolist()

    def weighted_lag(offset: int) -> Column:
        lag_days = F.datediff(
            "report_date", F.lag("report_date", offset).over(date_ordered_window())
        )
        weight = F.get("week_weights", lag_days - 1)
        return F.zeroifnull(weight * F.lag("cases", offset).over(date_ordered_window()))

    pressure = sum(map(weighted_lag, range(1, len(week_weights) + 1))) / sum(weights)
    return (
        case_series(reports)
        .withColumns(
            {"cases": non_negative("cases"), "week_weights": F.lit(week_weights)}
        )
        .select(
            "location",
            "report_date",
            F.sum("cases").over(trailing_week_window()).alias("week_cases"),
            pressure.alias("week_pressure"),
        )
        .withColumn("reproduction_number", F.try_divide("week_cases", "week_pressure"))
    )


def case_death_lag(reports: DataFrame, max_lag: int = 21) -> DataFrame:
    """Correlate each location's daily cases with its deaths 0 to `max_lag` days later.

    Only reported days are paired. The correlation is null if there are fewer than three pairs or
    either series is constant.
    """
    lead_columns = [
        F.array(
            *(
                F.lead(name, offset).over(date_ordered_window())
                for offset in range(max_lag + 1)
            )
        ).alias(alias)
        for name, alias in (("report_date", "later_dates"), ("deaths", "later_deaths"))
    ]
    pairs = (
        daily_totals_series(reports)
        .select("location", "report_date", "cases", *lead_columns)
        .select("*", F.posexplode("later_dates").alias("index", "later_date"))
        .select(
            "location",
            F.datediff("later_date", "report_date").alias("lag_days"),
            "cases",
            F.get("later_deaths", "index").alias("deaths"),
        )
        .filter(F.col("lag_days") <= max_lag)
    )
    both_vary = (F.min("cases") < F.max("cases")) & (F.min("deaths") < F.max("deaths"))
    # Spark's built-in `corr` fails on a constant series in ANSI mode.
    stddev_product = F.when(
        both_vary & (F.count("*") >= 3), F.stddev_pop("cases") * F.stddev_pop("deaths")
    )
    correlation = F.try_divide(F.covar_pop("cases", "deaths"), stddev_product)
    return pairs.groupBy("location", "lag_days").agg(
        F.count("*").alias("pairs"), correlation.alias("correlation")
    )
