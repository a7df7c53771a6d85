"""Compute the case, death and per-million reports from raw report lines.

Each report validates only the fields it reads, so a line dropped by one may count in another.
Locations are matched exactly, and duplicate lines and negative corrections are included in the
sums. Each report returns one row per location; `epiledger.plans.file_jobs` handles file I/O.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiledger.functions.measures import MILLION, per_million
from epiledger.operators.filters import filter_countries, fail_if_unparsable
from epiledger.operators.lines import (
    DAILY_HEADER,
    parse_case_lines,
    filter_lines_by_date_range,
    parse_daily_lines,
    parse_rate_lines,
    drop_lines_containing,
)
from epiledger.operators.totals import sum_by_location
from epiledger.study import STUDY_WINDOW, DateRange


def total_cases(
    lines: DataFrame,
    include_world: bool,
    window: DateRange = STUDY_WINDOW,
    strict: bool = False,
) -> DataFrame:
    """Compute `total_cases` per location within the window.

    The input includes World and International rows; `include_world` keeps both. A line with an
    unparsable case count is dropped, or fails the job if `strict` is set.
    """
    parsed = parse_case_lines(lines, window)
    if not include_world:
        parsed = filter_countries(parsed)
    if strict:
        parsed = fail_if_unparsable(parsed, "new_cases")
    return sum_by_location(parsed, "new_cases", "total_cases")


def deaths_in_range(
    lines: DataFrame, date_range: DateRange, strict: bool = False
) -> DataFrame:
    """Compute `total_deaths` per location within the range, ignoring fields after the fourth.

    A line with an unparsable death count is dropped, or fails the job if `strict` is set.
    """
    lines_in_range = drop_lines_containing(
        filter_lines_by_date_range(lines, date_range), DAILY_HEADER
    )
    parsed = parse_daily_lines(lines_in_range, "location", "new_deaths")
    if strict:
        parsed = fail_if_unparsable(parsed, "new_deaths")
    return sum_by_location(parsed, "new_deaths", "total_deaths")


def cases_per_million(lines: DataFrame, populations: DataFrame) -> DataFrame:
    """Compute each location's cases per million inhabitants, with no date filter.

    Locations without a population are dropped.
    """
    totals = sum_by_location(parse_rate_lines(lines), "new_cases", "cases")
    return totals.join(populations, "location").select(
        "location", per_million("cases").alias("cases_per_million")
    )


def summed_line_rates(lines: DataFrame, populations: DataFrame) -> DataFrame:
    """Compute `cases_per_million` as the sum of per-line rates, skipping lines containing `date`.

    All lines for a location share one population, so their scaled cases are summed first and
    divided once. This avoids shuffling individual lines for the population join.
    """
    parsed = parse_rate_lines(drop_lines_containing(lines, DAILY_HEADER))
    scaled = parsed.withColumn("scaled", F.col("new_cases") * MILLION)
    return (
        sum_by_location(scaled, "scaled", "scaled")
        .join(populations, "location")
        .select(
            "location", F.try_divide("scaled", "population").alias("cases_per_million")
        )
    )
