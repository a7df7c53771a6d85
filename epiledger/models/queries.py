"""Query entry points that run each model on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from epiledger.models import (
    back_projection,
    backtest,
    curves,
    forecasting,
    logistic,
    nowcast,
    regression,
    smoothing,
    undetected,
    waves,
)
from epiledger.sources.tables import DAILY_REPORTS, POPULATIONS
from epiledger.workspace import unique_folder_path


def smoothed_case_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each location's daily cases into level and daily trend components."""
    return smoothing.smoothed_case_trend(DAILY_REPORTS.read(spark, data_dir))


def infection_back_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-project reported cases to their infection dates."""
    return back_projection.back_project(DAILY_REPORTS.read(spark, data_dir))


def epidemic_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each location's waves and return their onset, peak, end and size."""
    return waves.epidemic_waves(DAILY_REPORTS.read(spark, data_dir))


def growth_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential growth rate per location and month."""
    return regression.fit_monthly_growth_rates(DAILY_REPORTS.read(spark, data_dir))


def logistic_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic curve to estimate each outbreak's final size, growth rate and midpoint."""
    return logistic.fit_logistic_curves(DAILY_REPORTS.read(spark, data_dir))


def deaths_from_cases_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress weekly deaths on cases in the current and previous two weeks, per continent."""
    return regression.regress_deaths_on_cases(
        DAILY_REPORTS.read(spark, data_dir), POPULATIONS.read(spark, data_dir)
    )


def late_report_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast cases in the study window's last four weeks, adjusting for late-arriving reports."""
    return nowcast.nowcast_cases(DAILY_REPORTS.read(spark, data_dir))


def case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each location's cases for the two weeks after the study window."""
    return forecasting.forecast_cases(DAILY_REPORTS.read(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly forecast, prediction interval and actual cases at each historical cutoff."""
    reports = DAILY_REPORTS.read(spark, data_dir)
    return backtest.backtest_forecast(
        reports, unique_folder_path(spark, "backtest-scores")
    )


def surge_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict, per location and week, the probability that next week's cases rise by at least 50%."""
    return forecasting.predict_surge_probabilities(DAILY_REPORTS.read(spark, data_dir))


def approx_similar_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's five approximate nearest neighbours by weekly case curve."""
    return curves.similar_curves(DAILY_REPORTS.read(spark, data_dir))


def curve_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into four clusters by the shape of their weekly case curves."""
    return curves.cluster_curves(DAILY_REPORTS.read(spark, data_dir))


def undetected_case_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's true infections and undetected fraction, with uncertainty."""
    return undetected.estimate_undetected_cases(
        DAILY_REPORTS.read(spark, data_dir), POPULATIONS.read(spark, data_dir)
    )
