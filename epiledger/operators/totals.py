"""Aggregations of report rows, the first step of nearly every job.

Raw reports can be heavily skewed by location. These sums use map-side partial aggregation and
leave at most one row per location and calendar day. Later steps can therefore safely window or
collect by location, which they never do on raw rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiledger.functions.dates import week_start
from epiledger.functions.measures import total
from epiledger.operators.filters import drop_nulls
from epiledger.operators.partitioning import repartition_by_location

DAY_KEY = ["location", "report_date"]


def sum_by_location(df: DataFrame, measure: str, alias: str) -> DataFrame:
    """Sum `measure` per location as `alias`, ignoring rows with a null location or measure."""
    return (
        drop_nulls(df, "location", measure)
        .groupBy("location")
        .agg(F.sum(measure).alias(alias))
    )


def case_and_death_totals(prefix: str = "") -> list[Column]:
    """Return the `cases` and `deaths` sum expressions, treating null counts as 0."""
    return [
        total("new_cases").alias(f"{prefix}cases"),
        total("new_deaths").alias(f"{prefix}deaths"),
    ]


def aggregate_by_period(reports: DataFrame, period: Column | str) -> DataFrame:
    """Sum `cases` and `deaths` per location and period, ignoring null locations and dates."""
    valid_reports = drop_nulls(reports, "location", "report_date")
    return valid_reports.groupBy("location", period).agg(*case_and_death_totals())


def daily_totals(reports: DataFrame) -> DataFrame:
    """Sum `cases` and `deaths` per location and `report_date`."""
    return aggregate_by_period(reports, "report_date")


def weekly_totals(reports: DataFrame) -> DataFrame:
    """Sum `cases` and `deaths` per location and `week_start`."""
    return aggregate_by_period(reports, week_start().alias("week_start"))


def sum_cases_by_period(reports: DataFrame, period: Column | str) -> DataFrame:
    """Sum `cases` per location and period, omitting periods whose case counts are all null."""
    valid_reports = drop_nulls(reports, "location", "report_date", "new_cases")
    return valid_reports.groupBy("location", period).agg(
        F.sum("new_cases").alias("cases")
    )


def daily_cases(reports: DataFrame) -> DataFrame:
    """Sum `cases` per location and `report_date`, omitting days without a case count."""
    return sum_cases_by_period(reports, "report_date")


def case_series(reports: DataFrame) -> DataFrame:
    """Return `daily_cases`, repartitioned for per-location window functions."""
    return repartition_by_location(daily_cases(reports), reports)


def daily_totals_series(reports: DataFrame) -> DataFrame:
    """Return `daily_totals`, repartitioned for per-location window functions."""
    return repartition_by_location(daily_totals(reports), reports)
