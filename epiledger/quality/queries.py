"""Entry points for running the data quality checks over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from epiledger.quality import (
    anomalies,
    names,
    reconciliation,
    register,
    sampling,
    timeliness,
)
from epiledger.sources.tables import DAILY_LINES, DAILY_REPORTS, POPULATIONS


def population_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one population per location, flagging conflicting register entries."""
    return register.population_lookup(POPULATIONS.read(spark, data_dir))


def population_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which locations the per-million report drops and why, and any unused populations."""
    return register.population_coverage(
        DAILY_REPORTS.read(spark, data_dir), POPULATIONS.read(spark, data_dir)
    )


def unmatched_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest match for each reported name missing from the register."""
    return names.suggest_register_names(
        DAILY_REPORTS.read(spark, data_dir), POPULATIONS.read(spark, data_dir)
    )


def recovered_cases_per_million(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cases per million, including cases reported under misspelt names."""
    return names.recovered_cases_per_million(
        DAILY_REPORTS.read(spark, data_dir), POPULATIONS.read(spark, data_dir)
    )


def location_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the old and new names of renamed locations and sum each group's cases."""
    return names.alias_groups(
        DAILY_REPORTS.read(spark, data_dir), POPULATIONS.read(spark, data_dir)
    )


def world_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored daily World totals with the sum of all other locations."""
    return reconciliation.reconcile_world_totals(DAILY_REPORTS.read(spark, data_dir))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the report files with the typed feed by location and day."""
    return reconciliation.reconcile_feeds(
        DAILY_LINES.read(spark, data_dir), DAILY_REPORTS.read(spark, data_dir)
    )


def cases_outside_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each location's cases before, within and after the study window, and with no date."""
    return reconciliation.cases_outside_window(DAILY_REPORTS.read(spark, data_dir))


def report_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, missing values, negative corrections and future dates per location."""
    return anomalies.profile_report_quality(DAILY_REPORTS.read(spark, data_dir))


def backlog_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with far more cases than the surrounding days."""
    return anomalies.detect_backlog_spikes(DAILY_REPORTS.read(spark, data_dir))


def absorb_negative_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case series with negative corrections deducted from the most recent earlier cases."""
    return anomalies.absorb_negative_corrections(DAILY_REPORTS.read(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in the study window during which a location stopped reporting."""
    return timeliness.reporting_gaps(DAILY_REPORTS.read(spark, data_dir))


def reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, 95th percentile and maximum reporting delay per location."""
    return timeliness.reporting_delays(DAILY_REPORTS.read(spark, data_dir))


def spot_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals for a reproducible random sample of twenty countries."""
    return sampling.spot_check_sample(DAILY_REPORTS.read(spark, data_dir))
