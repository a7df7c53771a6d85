"""Report quality profiling, anomaly detection and adjustment of negative corrections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiledger.functions.dates import delay_days
from epiledger.functions.measures import median_of, non_negative, total, total_where
from epiledger.operators.series import day_range_window, with_running_cases
from epiledger.operators.totals import case_series


def profile_report_quality(reports: DataFrame) -> DataFrame:
    """Count duplicate, incomplete and implausible rows per location, including the null location.

    Aggregates by distinct row, then by day, then by location. Each stage is partially aggregated
    before its shuffle, so neither a large location nor a heavily duplicated row causes task skew.
    """
    cases = F.col("new_cases")
    deaths = F.col("new_deaths")
    day = F.col("report_date")
    checks = {
        "undated_rows": day.isNull(),
        "incomplete_rows": cases.isNull() | deaths.isNull(),
        "negative_rows": (cases < 0) | (deaths < 0),
        "future_rows": delay_days() < 0,
    }
    return (
        reports.groupBy("location", day, cases, deaths, "received_at")
        .agg(F.count("*").alias("copies"))
        .groupBy("location", day)
        .agg(
            total("copies").alias("report_rows"),
            total(F.col("copies") - 1).alias("repeated_rows"),
            *(
                total_where(condition, "copies").alias(name)
                for name, condition in checks.items()
            ),
        )
        .groupBy("location")
        .agg(
            *(total(name).alias(name) for name in ("report_rows", "repeated_rows")),
            F.count(day).alias("reported_days"),
            *(total(name).alias(name) for name in checks),
        )
    )


def detect_backlog_spikes(
    reports: DataFrame,
    radius_days: int = 7,
    min_neighbours: int = 5,
    min_cases: int = 20,
    factor: float = 4,
) -> DataFrame:
    """Return days whose cases exceed `factor` times the median of their neighbours.

    Neighbours are the other reported days within `radius_days` on either side.
    """
    neighbours = F.concat(
        F.collect_list("cases").over(day_range_window(-radius_days, -1)),
        F.collect_list("cases").over(day_range_window(1, radius_days)),
    )
    return (
        case_series(reports)
        .withColumn("neighbours", neighbours)
        .withColumn("neighbour_days", F.size("neighbours"))
        .filter(
            (F.col("cases") >= min_cases) & (F.col("neighbour_days") >= min_neighbours)
        )
        .withColumn("typical_cases", median_of("neighbours"))
        .filter(F.col("cases") > factor * F.col("typical_cases"))
        .drop("neighbours")
    )


def absorb_negative_corrections(reports: DataFrame) -> DataFrame:
    """Deduct negative daily counts from the most recent earlier cases, so no day is negative.

    Each running total becomes the minimum of the current and all later totals, floored at 0.
    """
    # Compute the look-ahead as a running minimum in descending date order, which takes one pass.
    date_desc_window = Window.partitionBy("location").orderBy(F.desc("report_date"))
    lookahead_window = date_desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    previous_total = F.lead("adjusted_total", default=0).over(date_desc_window)
    return (
        with_running_cases(case_series(reports))
        .withColumn(
            "adjusted_total", non_negative(F.min("total_cases").over(lookahead_window))
        )
        .withColumn("adjusted_cases", F.col("adjusted_total") - previous_total)
        .select("location", "report_date", "cases", "adjusted_cases", "adjusted_total")
    )
