"""Timeliness checks for reporting gaps and delays."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiledger.functions.dates import delay_days
from epiledger.functions.measures import total, total_where
from epiledger.operators.filters import drop_nulls
from epiledger.operators.partitioning import repartition_by_location
from epiledger.operators.series import date_ordered_window
from epiledger.study import STUDY_WINDOW, DateRange


def reporting_gaps(reports: DataFrame, window: DateRange = STUDY_WINDOW) -> DataFrame:
    """Find ranges of consecutive missing days in `window` after each location's first report."""
    report_dates = (
        drop_nulls(reports, "location")
        .filter(F.col("report_date") <= window.end)
        .select("location", "report_date")
        .distinct()
    )
    next_report_date = F.coalesce(
        F.lead("report_date").over(date_ordered_window()), F.lit(window.day_after)
    )
    return (
        repartition_by_location(report_dates, reports)
        .select(
            "location",
            F.greatest(F.date_add("report_date", 1), F.lit(window.start)).alias(
                "gap_start"
            ),
            F.date_sub(next_report_date, 1).alias("gap_end"),
        )
        .filter(F.col("gap_start") <= F.col("gap_end"))
        .withColumn("missing_days", F.datediff("gap_end", "gap_start") + 1)
        .withColumn("open_ended", F.col("gap_end") == window.end)
    )


def reporting_delays(reports: DataFrame, on_time_days: int = 1) -> DataFrame:
    """Compute exact percentiles of reporting delay in days for each location.

    Rows dated after their arrival are ignored. Percentiles are computed from a histogram of
    delays, which stays small regardless of the row count.
    """
    histogram = (
        drop_nulls(reports, "location", "report_date")
        .filter(delay_days() >= 0)
        .groupBy("location", delay_days().alias("delay"))
        .agg(F.count("*").alias("rows"))
    )
    location_window = Window.partitionBy("location")
    cumulative = histogram.withColumns(
        {
            "rows_so_far": F.sum("rows").over(location_window.orderBy("delay")),
            "all_rows": F.sum("rows").over(location_window),
        }
    )

    def percentile(percent: int) -> Column:
        meets_threshold = F.col("rows_so_far") * 100 >= F.col("all_rows") * percent
        return F.min(F.when(meets_threshold, F.col("delay")))

    return cumulative.groupBy("location").agg(
        total("rows").alias("report_rows"),
        percentile(50).alias("median_delay"),
        percentile(95).alias("p95_delay"),
        F.max("delay").alias("max_delay"),
        total_where(F.col("delay") > on_time_days, "rows").alias("late_rows"),
    )
