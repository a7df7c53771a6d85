"""Approximate aggregations using fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiledger.functions.dates import month_start, week_start
from epiledger.functions.measures import per_million, total
from epiledger.operators.filters import (
    filter_countries,
    filter_by_date_range,
    drop_nulls,
)
from epiledger.operators.population import populated_places
from epiledger.operators.totals import daily_cases
from epiledger.sinks.folders import overwrite_table
from epiledger.study import DateRange
from epiledger.workspace import materialize

# HyperLogLog sketches have 2 ** 14 registers, for a standard error under 1%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def store_activity_summaries(reports: DataFrame, table_path: str) -> DataFrame:
    """Write and return daily row counts and country sketches for reports with positive cases."""
    active = drop_nulls(filter_countries(reports), "report_date").filter(
        F.col("new_cases") > 0
    )
    summaries = active.groupBy("report_date").agg(
        F.count("*").alias("report_rows"),
        # Hash the location names because the sketch ignores empty strings.
        F.hll_sketch_agg(F.xxhash64("location"), SKETCH_BITS).alias("sketch"),
    )
    return overwrite_table(summaries, table_path)


def active_locations_by_period(summaries: DataFrame) -> DataFrame:
    """Merge the daily summaries by day, week, month and overall."""
    period_starts = {
        "day": F.col("report_date"),
        "week": week_start(),
        "month": month_start(),
        "all": F.lit(None).cast("date"),
    }
    return (
        summaries.withColumns(period_starts)
        .unpivot(summaries.columns, list(period_starts), "period", "start")
        .groupBy("period", "start")
        .agg(
            F.coalesce("start", F.min("report_date")).alias("period_start"),
            *_merged_summary_columns(),
        )
        .drop("start")
    )


def active_locations_in_range(summaries: DataFrame, date_range: DateRange) -> DataFrame:
    """Merge the daily summaries in a date range into a single row."""
    return filter_by_date_range(summaries, date_range).agg(*_merged_summary_columns())


def _merged_summary_columns() -> list[Column]:
    return [
        total("report_rows").alias("report_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_locations"),
    ]


def weekly_rate_quantiles(
    reports: DataFrame,
    populations: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate percentiles of daily cases per million over each week's location-days."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(
        per_million("cases"), probabilities, QUANTILE_ACCURACY
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    return (
        daily_cases(reports)
        .join(populated_places(populations), "location")
        .groupBy(week_start().alias("week_start"))
        .agg(F.count("*").alias("location_days"), quantiles.alias("quantiles"))
        .select("*", F.explode(percentile_map).alias("percent", "cases_per_million"))
        .select("week_start", "percent", "location_days", "cases_per_million")
    )


def heavy_reporters(reports: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find locations that account for at least `min_share` of all rows, using bounded memory.

    A frequent-items pass keeps 2 / `min_share` candidates, including every heavy hitter. A second
    pass computes exact counts for those candidates and removes the false positives.
    """
    locations = drop_nulls(reports, "location").select("location")
    (candidates,) = locations.freqItems(["location"], min_share / 2).first()
    candidate = F.when(F.col("location").isin(candidates), F.col("location")).alias(
        "location"
    )
    counts = materialize(
        locations.groupBy(candidate).agg(F.count("*").alias("estimated_rows"))
    )
    return (
        drop_nulls(counts, "location")
        .withColumn("total_rows", counts.agg(F.sum("estimated_rows")).scalar())
        .filter(F.col("estimated_rows") / F.col("total_rows") >= min_share)
    )
