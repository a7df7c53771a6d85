"""Reproducible random sampling of countries for manual spot checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiledger.operators.filters import filter_countries, filter_by_date_range
from epiledger.operators.totals import case_and_death_totals
from epiledger.study import STUDY_WINDOW, DateRange


def spot_check_sample(
    reports: DataFrame, seed: int = 42, size: int = 20, window: DateRange = STUDY_WINDOW
) -> DataFrame:
    """Return daily totals for a hash-based sample of `size` countries.

    Selects the countries with the smallest SHA-256 digest of `seed:name`, so the sample is uniform
    and reproducible on any cluster or with any tool. Only the sampled names are broadcast.
    """
    country_reports = filter_countries(filter_by_date_range(reports, window))
    location_hash = F.sha2(F.concat(F.lit(f"{seed}:"), "location"), 256)
    sampled_locations = (
        country_reports.select("location").distinct().orderBy(location_hash).limit(size)
    )
    return (
        country_reports.join(F.broadcast(sampled_locations), "location", "left_semi")
        .groupBy("location", "report_date")
        .agg(F.count("*").alias("report_rows"), *case_and_death_totals())
    )
