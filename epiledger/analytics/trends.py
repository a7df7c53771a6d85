"""Time series trends per location: running totals, averages, growth and peaks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiledger.functions.measures import per_million, ratio_to_positive
from epiledger.operators.filters import drop_nulls
from epiledger.operators.partitioning import repartition_by_location
from epiledger.operators.population import with_population
from epiledger.operators.series import (
    date_ordered_window,
    day_range_window,
    cumulative_window,
    trailing_week_window,
    lag_weeks,
    with_running_cases,
)
from epiledger.operators.totals import case_series, daily_totals_series, weekly_totals


def cumulative_series(reports: DataFrame) -> DataFrame:
    """Return one row per day from each location's first report to its last, with running totals.

    Totals are computed before gap filling, so the generated rows are never shuffled or sorted.
    """
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("report_date").over(date_ordered_window()), 1), "report_date"
    )
    daily = (
        daily_totals_series(reports)
        .withColumns(
            {
                "total_cases": F.sum("cases").over(cumulative_window()),
                "total_deaths": F.sum("deaths").over(cumulative_window()),
                "last_covered": fill_end_date,
            }
        )
        .withColumn(
            "offset",
            F.explode(F.sequence(F.lit(0), F.datediff("last_covered", "report_date"))),
        )
    )
    is_reported = F.col("offset") == 0
    return daily.select(
        "location",
        F.date_add("report_date", "offset").alias("report_date"),
        is_reported.alias("reported"),
        *(
            F.when(is_reported, F.col(name)).otherwise(0).alias(name)
            for name in ("cases", "deaths")
        ),
        "total_cases",
        "total_deaths",
    )


def rolling_weekly_average(reports: DataFrame, populations: DataFrame) -> DataFrame:
    """Average cases over the seven calendar days ending on each reported day; gaps count as 0."""
    averages = case_series(reports).select(
        "location",
        "report_date",
        F.count("*").over(trailing_week_window()).cast("int").alias("days_reported"),
        (F.sum("cases").over(trailing_week_window()) / 7).alias("average_cases"),
    )
    return with_population(averages, populations, "left").select(
        *averages.columns, per_million("average_cases").alias("average_per_million")
    )


def weekday_adjusted_cases(reports: DataFrame, min_weeks: int = 4) -> DataFrame:
    """Adjust daily cases for each location's day-of-week seasonality.

    `weekday_factor` uses only days with a complete centered seven-day window: it is the sum of
    their cases divided by the sum of their window averages. It defaults to 1 if there are fewer
    than `min_weeks` such days or either sum is not positive.
    """
    week_window = day_range_window(-3, 3)
    weekday_window = Window.partitionBy("location", F.weekday("report_date"))
    full_week_total = F.when(
        F.count("*").over(week_window) == 7, F.sum("cases").over(week_window)
    )
    weekday_sum = F.sum(F.when(F.isnotnull("week_total"), F.col("cases"))).over(
        weekday_window
    )
    week_sum = F.sum("week_total").over(weekday_window)
    has_enough_data = (
        (F.count("week_total").over(weekday_window) >= min_weeks)
        & (weekday_sum > 0)
        & (week_sum > 0)
    )
    return (
        case_series(reports)
        .withColumn("week_total", full_week_total)
        .withColumn(
            "weekday_factor",
            F.when(has_enough_data, 7.0 * weekday_sum / week_sum).otherwise(1.0),
        )
        .withColumn("adjusted_cases", F.col("cases") / F.col("weekday_factor"))
        .drop("week_total")
    )


def weekly_growth(reports: DataFrame) -> DataFrame:
    """Compute weekly cases and deaths, and their ratios to the prior week's totals if positive."""

    def growth_ratio(column: str) -> Column:
        return ratio_to_positive(F.col(column), lag_weeks(column))

    return repartition_by_location(weekly_totals(reports), reports).withColumns(
        {"case_growth": growth_ratio("cases"), "death_growth": growth_ratio("deaths")}
    )


def case_peaks(reports: DataFrame) -> DataFrame:
    """Return each location's peak and latest seven-day counts. Tied peaks use the earliest date."""
    counts = case_series(reports).withColumn(
        "count", F.sum("cases").over(trailing_week_window())
    )
    peak_sort_key = F.struct("count", -F.unix_date("report_date"))
    peaks = counts.groupBy("location").agg(
        F.max_by("report_date", peak_sort_key).alias("peak_date"),
        F.max("count").alias("peak_cases"),
        F.max("report_date").alias("latest_date"),
        F.max_by("count", "report_date").alias("latest_cases"),
    )
    share = ratio_to_positive(F.col("latest_cases"), F.col("peak_cases"))
    return peaks.withColumn("share_of_peak", share)


def aligned_trajectories(
    reports: DataFrame, populations: DataFrame, threshold: int = 100
) -> DataFrame:
    """Align running case totals by days since the total first reached `threshold`."""
    threshold_date = F.min(
        F.when(F.col("total_cases") >= threshold, F.col("report_date"))
    ).over(cumulative_window())
    aligned = with_running_cases(case_series(reports)).select(
        "location",
        "report_date",
        F.datediff("report_date", threshold_date).alias("days_since"),
        "total_cases",
    )
    return with_population(
        drop_nulls(aligned, "days_since"), populations, "left"
    ).select(*aligned.columns, per_million("total_cases").alias("cases_per_million"))
