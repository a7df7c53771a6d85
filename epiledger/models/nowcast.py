"""Nowcast recent case counts by adjusting for late-arriving reports."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiledger.functions.dates import delay_days, received_before
from epiledger.functions.measures import total_where
from epiledger.operators.filters import filter_by_date_range
from epiledger.operators.totals import daily_cases
from epiledger.study import STUDY_WINDOW, WORLD, DateRange


def nowcast_cases(
    reports: DataFrame, window: DateRange = STUDY_WINDOW, recent_days: int = 29
) -> DataFrame:
    """Return known and estimated final case counts for the last `recent_days` of the window.

    `completeness` is the fraction of a day's cases received within a given delay, estimated from
    the earlier days of the window and pooled across locations. Corrections, the stored World total
    and rows received after the window ends are excluded.
    """
    received = reports.filter(
        received_before(window.day_after)
        & (F.col("location") != WORLD)
        & (F.col("new_cases") > 0)
    )
    training_range = DateRange(window.start, window.end - timedelta(days=recent_days))
    nowcast_range = DateRange(training_range.day_after, window.end)
    by_age = _completeness_by_age(
        filter_by_date_range(received, training_range), recent_days
    ).scalar()
    return (
        daily_cases(filter_by_date_range(received, nowcast_range))
        .withColumnRenamed("cases", "known_cases")
        .withColumn(
            "completeness", F.get(by_age, F.datediff(F.lit(window.end), "report_date"))
        )
        .withColumn("nowcast_cases", F.try_divide("known_cases", "completeness"))
    )


def _completeness_by_age(reports: DataFrame, num_days: int) -> DataFrame:
    """Return one row with an array whose element `i` is the fraction of cases received in <= i days."""
    by_delay = reports.groupBy(delay_days().alias("delay")).agg(
        F.sum("new_cases").alias("cases")
    )
    fractions = (
        F.try_divide(total_where(F.col("delay") <= age, "cases"), F.sum("cases"))
        for age in range(num_days)
    )
    return by_delay.agg(F.array(*fractions))
