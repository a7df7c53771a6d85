"""Batch validation and evaluation of requests for death totals over a date range."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiledger.functions.parsing import parse_date
from epiledger.operators.filters import filter_by_date_range, drop_nulls
from epiledger.operators.lines import with_parsed_fields
from epiledger.operators.partitioning import repartition_by_location
from epiledger.operators.series import (
    date_ordered_window,
    collect_sorted_series,
    cumulative_window,
)
from epiledger.operators.skew import lookup_join
from epiledger.study import STUDY_WINDOW, DateRange, RejectionReason

ACCEPTED = "ok"


def validate_requests(
    requests: DataFrame, window: DateRange = STUDY_WINDOW
) -> DataFrame:
    """Add `start_date`, `end_date` and `status`, using the rules of `study.parse_date_range`."""
    start = F.col("start_date")
    end = F.col("end_date")
    status = (
        F.when(start.isNull() | end.isNull(), RejectionReason.INVALID_DATE.value)
        .when(start > end, RejectionReason.START_AFTER_END.value)
        .when(
            (start < window.start) | (end > window.end),
            RejectionReason.OUT_OF_RANGE.value,
        )
        .otherwise(ACCEPTED)
    )
    parsed = with_parsed_fields(
        requests,
        start_date=parse_date(F.col("start_text")),
        end_date=parse_date(F.col("end_text")),
    )
    return parsed.withColumn("status", status)


def answer_requests(
    requests: DataFrame, reports: DataFrame, window: DateRange = STUDY_WINDOW
) -> DataFrame:
    """Return `report_rows` and `total_deaths` (null if no rows match) for each valid request.

    Requests are joined to per-location running totals instead of raw report rows. Each result is
    the difference of two running totals, so its cost is independent of both the length of the
    date range and the location's row count.
    """
    valid_requests = validate_requests(requests, window).filter(
        F.col("status") == ACCEPTED
    )
    totals = _running_totals(reports, requests.select("location").distinct(), window)
    joined = lookup_join(valid_requests, totals, ["location"], "left")

    def running_total_at(day: Column, field: str) -> Column:
        return F.zeroifnull(F.get(field, F.datediff(day, "first_day")))

    def range_total(field: str) -> Column:
        return running_total_at(F.col("end_date"), field) - running_total_at(
            F.date_sub("start_date", 1), field
        )

    return joined.select(
        "request_id",
        range_total("rows").alias("report_rows"),
        F.when(range_total("rows") > 0, range_total("deaths")).alias("total_deaths"),
    )


def _running_totals(
    reports: DataFrame, locations: DataFrame, window: DateRange
) -> DataFrame:
    """Return daily cumulative rows and deaths per location, from `first_day` to the window end."""
    daily = (
        drop_nulls(filter_by_date_range(reports, window), "location", "new_deaths")
        .groupBy("location", "report_date")
        .agg(F.count("*").alias("rows"), F.sum("new_deaths").alias("deaths"))
    )
    # A semi-join would be pushed below the aggregation, sending a location's raw rows to one task.
    requested_locations = repartition_by_location(locations, reports)
    requested_daily = repartition_by_location(daily, reports).join(
        requested_locations, "location"
    )
    cumulative = F.struct(
        *(
            F.sum(name).over(cumulative_window()).alias(name)
            for name in ("rows", "deaths")
        )
    )
    next_day = F.coalesce(
        F.lead("report_date").over(date_ordered_window()), F.lit(window.day_after)
    )
    return (
        requested_daily.withColumn(
            "stretch", F.array_repeat(cumulative, F.datediff(next_day, "report_date"))
        )
        .groupBy("location")
        .agg(
            F.min("report_date").alias("first_day"),
            F.flatten(collect_sorted_series("report_date", "stretch")["stretch"]).alias(
                "totals"
            ),
        )
        .select("location", "first_day", "totals.rows", "totals.deaths")
    )
