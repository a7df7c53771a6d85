"""Compare outbreaks by the shape of their normalised weekly case curves."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiledger.functions.dates import days_since
from epiledger.operators.clustering import k_means
from epiledger.operators.filters import filter_by_date_range
from epiledger.operators.neighbours import nearest_neighbours
from epiledger.operators.series import dense_counts
from epiledger.operators.totals import sum_cases_by_period
from epiledger.study import STUDY_WINDOW, DateRange


def weekly_curves(reports: DataFrame, window: DateRange = STUDY_WINDOW) -> DataFrame:
    """Compute each location's `curve`: the fraction of its cases in each full week.

    Weeks are aligned to the end of the window. Negative weekly totals are treated as 0, and
    locations with no cases are excluded.
    """
    num_weeks = window.days // 7
    full_weeks = DateRange(window.day_after - timedelta(weeks=num_weeks), window.end)
    week_index = (days_since(full_weeks.start) / 7).cast("int").alias("week")
    return (
        sum_cases_by_period(filter_by_date_range(reports, full_weeks), week_index)
        .filter(F.col("cases") > 0)
        .groupBy("location")
        .agg(
            dense_counts("week", "cases", num_weeks).alias("counts"),
            F.sum("cases").alias("total"),
        )
        .select(
            "location",
            F.transform("counts", lambda n: n / F.col("total")).alias("curve"),
        )
    )


def similar_curves(reports: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Find each location's approximate nearest neighbours by curve, with their exact `distance`."""
    points = weekly_curves(reports).toDF("id", "point")
    return nearest_neighbours(points, num_neighbours).withColumnRenamed(
        "id", "location"
    )


def cluster_curves(reports: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each location's k-means cluster and its curve's `distance` from the centroid."""
    return k_means(weekly_curves(reports), "curve", num_clusters).drop("curve")
