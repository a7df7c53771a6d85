"""Location rankings. Location cardinality is unbounded, so no ranking runs in a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiledger.functions.dates import week_start
from epiledger.functions.measures import per_million
from epiledger.operators.filters import filter_countries, filter_by_date_range
from epiledger.operators.ordering import (
    top_n_per_group,
    ordered_scan,
    with_descending_rank,
)
from epiledger.operators.population import populated_places
from epiledger.operators.series import lag_weeks
from epiledger.operators.totals import sum_cases_by_period, sum_by_location
from epiledger.study import STUDY_WINDOW, DateRange
from epiledger.workspace import materialize


def top_locations_by_rate(
    reports: DataFrame, populations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each continent's top locations by cases per million, breaking ties by name."""
    rates = (
        sum_by_location(reports, "new_cases", "total_cases")
        .join(populated_places(populations), "location")
        .withColumn("cases_per_million", per_million("total_cases"))
    )
    sort_order = [F.desc("cases_per_million"), "location"]
    ranked = top_n_per_group(rates, ["continent"], sort_order, top_n, "position")
    return ranked.select(
        "continent", "position", "location", "total_cases", "cases_per_million"
    )


def weekly_location_ranks(reports: DataFrame) -> DataFrame:
    """Rank countries by weekly cases and add the previous week's rank. Ties share a rank."""
    weekly = sum_cases_by_period(
        filter_countries(reports), week_start().alias("week_start")
    )
    ranked = with_descending_rank(
        weekly, ["week_start"], "cases", "location", "case_rank"
    )
    previous_rank = lag_weeks("case_rank").alias("previous_rank")
    return ranked.select("week_start", "location", "cases", "case_rank", previous_rank)


def case_concentration(
    reports: DataFrame, window: DateRange = STUDY_WINDOW
) -> DataFrame:
    """Rank countries by descending cases in the window, with individual and cumulative shares."""
    filtered_reports = filter_countries(filter_by_date_range(reports, window))
    totals = materialize(sum_by_location(filtered_reports, "new_cases", "total_cases"))
    grand_total = totals.agg(F.sum("total_cases")).scalar()
    ranked = ordered_scan(
        totals,
        group_by=[],
        order_by=[F.desc("total_cases"), "location"],
        running_sums={"position": F.lit(1), "cases_so_far": F.col("total_cases")},
    )
    return ranked.withColumn("all_cases", grand_total).select(
        "location",
        "total_cases",
        "position",
        F.try_divide("total_cases", "all_cases").alias("case_share"),
        F.try_divide("cases_so_far", "all_cases").alias("running_share"),
    )
