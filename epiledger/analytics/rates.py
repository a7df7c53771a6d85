"""Per-capita rates and aggregates by location and continent."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiledger.functions.dates import month_start
from epiledger.functions.measures import non_negative, per_million, ratio_to_positive
from epiledger.operators.filters import (
    filter_countries,
    filter_by_date_range,
    drop_nulls,
)
from epiledger.operators.population import (
    populated_places,
    with_population_and_continent,
    with_population,
)
from epiledger.operators.totals import (
    case_and_death_totals,
    daily_cases,
    daily_totals,
    aggregate_by_period,
)
from epiledger.study import STUDY_WINDOW, WORLD, DateRange


def daily_rates(reports: DataFrame, populations: DataFrame) -> DataFrame:
    """Compute daily cases and deaths per million for locations with a known population."""
    return with_population(daily_totals(reports), populations).select(
        "location",
        "report_date",
        "population",
        per_million("cases").alias("cases_per_million"),
        per_million("deaths").alias("deaths_per_million"),
    )


def fatality_rates(
    reports: DataFrame, populations: DataFrame, window: DateRange = STUDY_WINDOW
) -> DataFrame:
    """Compute deaths per case and per million in the window for each location reporting in it."""
    totals = (
        drop_nulls(filter_by_date_range(reports, window), "location")
        .groupBy("location")
        .agg(*case_and_death_totals("total_"))
    )
    return with_population(totals, populations, "left").select(
        *totals.columns,
        ratio_to_positive(F.col("total_deaths"), F.col("total_cases")).alias(
            "deaths_per_case"
        ),
        per_million("total_deaths").alias("deaths_per_million"),
    )


def continent_rates(reports: DataFrame, populations: DataFrame) -> DataFrame:
    """Compute each continent's cases and deaths per million inhabitants of its reporting countries.

    Reports are aggregated by country before the join so that each population is counted once.
    """
    country_totals = (
        filter_countries(reports)
        .groupBy("location")
        .agg(*case_and_death_totals("total_"))
    )
    return (
        country_totals.join(populated_places(populations), "location")
        .groupBy("continent")
        .agg(
            F.count("*").alias("locations"),
            *(
                F.sum(name).alias(name)
                for name in ("population", "total_cases", "total_deaths")
            ),
        )
        .withColumn("cases_per_million", per_million("total_cases"))
        .withColumn("deaths_per_million", per_million("total_deaths"))
    )


def continent_month_rollup(reports: DataFrame, populations: DataFrame) -> DataFrame:
    """Roll up monthly location totals, with continent and month subtotals and a grand total.

    World is excluded because it is already an aggregate. No distinct count is needed: a location
    has one row per group below the grand total, and the grand total counts only its first month.
    """
    location_reports = reports.filter(F.col("location") != WORLD)
    monthly = with_population_and_continent(
        aggregate_by_period(location_reports, month_start().alias("month_start")),
        populations,
    )
    first_month = F.min("month_start").over(Window.partitionBy("location"))
    is_grand_total = F.grouping("month_start") == 1
    level = (
        F.when(is_grand_total, "all")
        .when(F.grouping("continent") == 1, "month")
        .when(F.grouping("location") == 1, "continent")
        .otherwise("location")
    )
    return (
        monthly.withColumn("is_first", F.col("month_start") == first_month)
        .rollup("month_start", "continent", "location")
        .agg(
            level.alias("level"),
            F.sum("cases").alias("cases"),
            F.sum("deaths").alias("deaths"),
            F.when(is_grand_total, F.count_if("is_first"))
            .otherwise(F.count("*"))
            .alias("locations"),
        )
        .select(
            "level",
            "month_start",
            "continent",
            "location",
            "cases",
            "deaths",
            "locations",
        )
    )


def outbreak_spread(reports: DataFrame, populations: DataFrame) -> DataFrame:
    """Count countries reporting their first case per continent and day, with running totals."""
    first_case_dates = (
        daily_cases(filter_countries(reports))
        .filter(F.col("cases") > 0)
        .groupBy("location")
        .agg(F.min("report_date").alias("report_date"))
    )
    daily = (
        with_population_and_continent(first_case_dates, populations)
        .groupBy("continent", "report_date")
        .agg(
            F.count("*").alias("new_locations"),
            F.sum(non_negative("population")).alias("people"),
        )
    )
    continent_window = Window.partitionBy("continent").orderBy("report_date")
    return daily.select(
        "continent",
        "report_date",
        "new_locations",
        F.sum("new_locations").over(continent_window).alias("locations_so_far"),
        F.sum("people").over(continent_window).alias("population_so_far"),
    )
