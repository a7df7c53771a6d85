"""Reconciliation checks for totals that are expected to match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiledger.functions.measures import total, total_where
from epiledger.operators.filters import drop_nulls
from epiledger.operators.lines import is_valid_line, parse_daily_lines
from epiledger.operators.totals import DAY_KEY, case_and_death_totals
from epiledger.study import STUDY_WINDOW, WORLD, DateRange


def reconcile_world_totals(reports: DataFrame) -> DataFrame:
    """Compare the source's daily World totals with the sums of all other locations."""
    is_world = F.col("location") == WORLD
    daily_totals = (
        drop_nulls(reports, "location", "report_date")
        .groupBy("report_date")
        .agg(
            F.sum(F.when(is_world, F.zeroifnull("new_cases"))).alias("world_cases"),
            F.sum(F.when(is_world, F.zeroifnull("new_deaths"))).alias("world_deaths"),
            total_where(~is_world, "new_cases").alias("summed_cases"),
            total_where(~is_world, "new_deaths").alias("summed_deaths"),
        )
    )
    cases_match = F.col("world_cases") == F.col("summed_cases")
    deaths_match = F.col("world_deaths") == F.col("summed_deaths")
    status = (
        F.when(F.col("world_cases").isNull(), "no_world_row")
        .when(cases_match & deaths_match, "equal")
        .otherwise("different")
    )
    return daily_totals.withColumn("status", status)


def reconcile_feeds(lines: DataFrame, reports: DataFrame) -> DataFrame:
    """Compare totals from valid report lines with those from the typed feed, by location and day.

    A feed's totals are null for days it has no rows for. Duplicates, resends and corrections are
    all included in the sums.
    """
    file_groups = parse_daily_lines(lines).filter(is_valid_line()).groupBy(DAY_KEY)
    typed_groups = drop_nulls(reports, *DAY_KEY).groupBy(DAY_KEY)
    daily_totals = file_groups.agg(*case_and_death_totals("file_")).join(
        typed_groups.agg(*case_and_death_totals("typed_")), DAY_KEY, "full"
    )
    cases_match = F.col("file_cases") == F.col("typed_cases")
    deaths_match = F.col("file_deaths") == F.col("typed_deaths")
    status = (
        F.when(F.isnull("typed_cases"), "files_only")
        .when(F.isnull("file_cases"), "typed_only")
        .when(cases_match & deaths_match, "equal")
        .otherwise("different")
    )
    return daily_totals.withColumn("status", status)


def cases_outside_window(
    reports: DataFrame, window: DateRange = STUDY_WINDOW
) -> DataFrame:
    """Sum each location's cases before, within and after `window`, and with no date.

    The case report counts only `cases_within`, while the per-million report uses `total_cases`.
    """
    day = F.col("report_date")
    return (
        drop_nulls(reports, "location", "new_cases")
        .groupBy("location")
        .agg(
            total_where(day < window.start, "new_cases").alias("cases_before"),
            total_where(window.contains("report_date"), "new_cases").alias(
                "cases_within"
            ),
            total_where(day > window.end, "new_cases").alias("cases_after"),
            total_where(day.isNull(), "new_cases").alias("cases_undated"),
            total("new_cases").alias("total_cases"),
        )
    )
