"""Compare two snapshots of the death report using their published output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiledger.functions.dates import received_before
from epiledger.operators.filters import filter_by_date_range
from epiledger.operators.totals import sum_by_location
from epiledger.sinks.text import write_tab_report, write_tuple_report
from epiledger.sources.results import read_tab_report, read_tuple_report
from epiledger.study import STUDY_WINDOW, DateRange


def compare_folders(
    spark: SparkSession, earlier_path: str, later_path: str
) -> DataFrame:
    """Compare a tab-separated death report with a later one in tuple format, per location.

    `status` is `added` or `removed` for a location in only one report, else `same` or `changed`.
    """
    earlier = read_tab_report(spark, earlier_path, "earlier_deaths", "bigint")
    later = read_tuple_report(spark, later_path, "later_deaths", "bigint")
    earlier_deaths = F.col("earlier_deaths")
    later_deaths = F.col("later_deaths")
    status = (
        F.when(earlier_deaths.isNull(), "added")
        .when(later_deaths.isNull(), "removed")
        .when(earlier_deaths == later_deaths, "same")
        .otherwise("changed")
    )
    return earlier.join(later, "location", "full").withColumn("status", status)


def publish_and_compare_snapshots(
    reports: DataFrame, output: str, window: DateRange = STUDY_WINDOW
) -> DataFrame:
    """Publish the window's death totals as of its end date and as of now, then compare them.

    Location names containing line breaks are excluded because they do not round-trip as text.
    """
    current_rows = filter_by_date_range(reports, window).filter(
        ~F.col("location").rlike(r"[\n\r]")
    )
    rows_at_window_end = current_rows.filter(received_before(window.day_after))
    earlier_path = f"{output}/earlier"
    later_path = f"{output}/later"
    write_tab_report(
        sum_by_location(rows_at_window_end, "new_deaths", "deaths"),
        earlier_path,
        single_file=False,
    )
    write_tuple_report(
        sum_by_location(current_rows, "new_deaths", "deaths"), later_path
    )
    return compare_folders(reports.sparkSession, earlier_path, later_path)
