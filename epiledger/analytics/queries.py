"""Named queries that run the descriptive analytics on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from epiledger.analytics import dynamics, rankings, rates, sketches, trends
from epiledger.sources.tables import DAILY_REPORTS, POPULATIONS
from epiledger.workspace import unique_folder_path


def daily_rates_per_million(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's daily cases and deaths per million inhabitants."""
    return rates.daily_rates(
        DAILY_REPORTS.read(spark, data_dir), POPULATIONS.read(spark, data_dir)
    )


def fatality_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deaths per case and per million inhabitants over the study window."""
    return rates.fatality_rates(
        DAILY_REPORTS.read(spark, data_dir), POPULATIONS.read(spark, data_dir)
    )


def continent_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each continent's population-weighted cases and deaths per million."""
    return rates.continent_rates(
        DAILY_REPORTS.read(spark, data_dir), POPULATIONS.read(spark, data_dir)
    )


def continent_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly location totals, with continent and month subtotals and a grand total."""
    return rates.continent_month_rollup(
        DAILY_REPORTS.read(spark, data_dir), POPULATIONS.read(spark, data_dir)
    )


def outbreak_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count newly affected countries per continent and day, with a running total."""
    return rates.outbreak_spread(
        DAILY_REPORTS.read(spark, data_dir), POPULATIONS.read(spark, data_dir)
    )


def top_locations_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continent's top ten locations by cases per million."""
    return rankings.top_locations_by_rate(
        DAILY_REPORTS.read(spark, data_dir), POPULATIONS.read(spark, data_dir)
    )


def weekly_location_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by new cases for each week."""
    return rankings.weekly_location_ranks(DAILY_REPORTS.read(spark, data_dir))


def case_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's share of cases in the study window, and the cumulative share."""
    return rankings.case_concentration(DAILY_REPORTS.read(spark, data_dir))


def cumulative_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per location, with running totals."""
    return trends.cumulative_series(DAILY_REPORTS.read(spark, data_dir))


def rolling_weekly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing seven-day average of new cases, absolute and per million inhabitants."""
    return trends.rolling_weekly_average(
        DAILY_REPORTS.read(spark, data_dir), POPULATIONS.read(spark, data_dir)
    )


def weekday_adjusted_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust daily cases for each location's day-of-week seasonality."""
    return trends.weekday_adjusted_cases(DAILY_REPORTS.read(spark, data_dir))


def weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cases and deaths and their week-over-week growth."""
    return trends.weekly_growth(DAILY_REPORTS.read(spark, data_dir))


def case_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's peak seven-day case count and compare the latest count with it."""
    return trends.case_peaks(DAILY_REPORTS.read(spark, data_dir))


def aligned_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align cumulative case curves by days since the hundredth case."""
    return trends.aligned_trajectories(
        DAILY_REPORTS.read(spark, data_dir), POPULATIONS.read(spark, data_dir)
    )


def doubling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days since each location's case total was last at most half its current value."""
    return dynamics.doubling_time(DAILY_REPORTS.read(spark, data_dir))


def high_incidence_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods with a 14-day incidence of at least 500 cases per million."""
    return dynamics.high_incidence_episodes(
        DAILY_REPORTS.read(spark, data_dir), POPULATIONS.read(spark, data_dir)
    )


def reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effective reproduction number per location and day."""
    return dynamics.reproduction_number(DAILY_REPORTS.read(spark, data_dir))


def case_death_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate cases with later deaths at lags of up to three weeks."""
    return dynamics.case_death_lag(DAILY_REPORTS.read(spark, data_dir))


def approx_active_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct countries reporting cases per day, week, month and overall."""
    summaries = sketches.store_activity_summaries(
        DAILY_REPORTS.read(spark, data_dir),
        unique_folder_path(spark, "activity-summaries"),
    )
    return sketches.active_locations_by_period(summaries)


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each week's median and upper percentiles of daily cases per million."""
    return sketches.weekly_rate_quantiles(
        DAILY_REPORTS.read(spark, data_dir), POPULATIONS.read(spark, data_dir)
    )


def approx_heavy_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations that account for at least half a percent of all report rows."""
    return sketches.heavy_reporters(DAILY_REPORTS.read(spark, data_dir))
