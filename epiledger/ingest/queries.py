"""Ingestion jobs that run over a data folder. Output tables go to a new working folder per run."""

from pyspark.sql import DataFrame, SparkSession

from epiledger.ingest import (
    daily_files,
    monthly_totals,
    population_file,
    resends,
    revisions,
)
from epiledger.ingest.consolidation import consolidate_files
from epiledger.ingest.overlaps import find_covered_files
from epiledger.sources.archive import restore_daily_files, restore_deliveries
from epiledger.sources.lines import read_lines
from epiledger.sources.tables import (
    DAILY_LINES,
    DAILY_REPORTS,
    POPULATION_LINES,
    REPORT_REVISIONS,
)
from epiledger.workspace import unique_folder_path


def ingest_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all data lines from the report files into a typed table partitioned by date."""
    lines = read_lines(spark, restore_daily_files(spark, data_dir))
    return daily_files.load_daily_lines(lines, unique_folder_path(spark, "daily-table"))


def quarantine_daily_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed report lines with their file ID, line number and rejection reason."""
    lines = DAILY_LINES.read(spark, data_dir)
    return daily_files.quarantine_lines(
        lines, unique_folder_path(spark, "daily-quarantine")
    )


def strict_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only report files with no malformed lines and return a summary of every file."""
    lines = DAILY_LINES.read(spark, data_dir)
    return daily_files.load_valid_files(lines, unique_folder_path(spark, "sound-files"))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each report file to the first file with the same lines."""
    return resends.find_resent_files(DAILY_LINES.read(spark, data_dir))


def overlapping_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each report file to another file containing nearly all its lines, if one exists."""
    return find_covered_files(DAILY_LINES.read(spark, data_dir))


def consolidate_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one clean row per location and day, deduplicating resent files and recomputing World."""
    deliveries_path = restore_deliveries(spark, data_dir)
    return consolidate_files(
        spark, deliveries_path, unique_folder_path(spark, "consolidated")
    )


def total_cases_without_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cases per location, with separate totals for original and resent files."""
    return resends.total_cases_without_resends(DAILY_LINES.read(spark, data_dir))


def ingest_population_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the population file as quoted CSV and load it into a typed table."""
    output_dir = unique_folder_path(spark, "population")
    return population_file.load_population_lines(
        POPULATION_LINES.read(spark, data_dir),
        f"{output_dir}/table",
        f"{output_dir}/quarantine",
    )


def merge_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts per location after merging revisions and withdrawals."""
    return revisions.merge_revisions(
        DAILY_REPORTS.read(spark, data_dir),
        REPORT_REVISIONS.read(spark, data_dir),
        unique_folder_path(spark, "revised-figures"),
    )


def revised_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-location totals for the study window, before and after revisions and withdrawals."""
    return revisions.revised_totals(
        DAILY_REPORTS.read(spark, data_dir), REPORT_REVISIONS.read(spark, data_dir)
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each revised day with its validity interval."""
    return revisions.revision_history(REPORT_REVISIONS.read(spark, data_dir))


def incremental_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative per-location totals for the study window as of each arrival month."""
    return monthly_totals.update_monthly_totals(
        DAILY_REPORTS.read(spark, data_dir), unique_folder_path(spark, "monthly-totals")
    )
