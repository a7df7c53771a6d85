"""Run the streaming jobs over all available data. Each run uses a new working folder."""

from pyspark.sql import DataFrame, SparkSession

from epiledger.sources.archive import restore_daily_files
from epiledger.sources.feeds import stream_lines, stream_table
from epiledger.sources.tables import DAILY_REPORTS, POPULATIONS, REPORT_REVISIONS
from epiledger.streaming.milestones import CaseMilestonesJob
from epiledger.streaming.repeats import DeduplicateReportsJob, LatestRevisionsJob
from epiledger.streaming.totals import (
    CasesPerMillionJob,
    TotalCasesJob,
    WeeklyDeathsJob,
)
from epiledger.workspace import unique_folder_path


def stream_total_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total-cases report incrementally as report files land in a folder."""
    job = TotalCasesJob(spark, unique_folder_path(spark, "live-total-cases"))
    return job.catch_up(stream_lines(spark, restore_daily_files(spark, data_dir)))


def stream_weekly_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly deaths per location, counting reports that missed the deadline separately."""
    job = WeeklyDeathsJob(spark, unique_folder_path(spark, "live-weekly-deaths"))
    return job.catch_up(stream_table(spark, data_dir, DAILY_REPORTS))


def stream_cases_per_million(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's cases per million incrementally from the report stream."""
    register_df = POPULATIONS.read(spark, data_dir)
    job = CasesPerMillionJob(
        spark, unique_folder_path(spark, "live-cases-per-million"), register_df
    )
    return job.catch_up(stream_table(spark, data_dir, DAILY_REPORTS))


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the report stream and return the distinct reports."""
    job = DeduplicateReportsJob(
        spark, unique_folder_path(spark, "live-distinct-reports")
    )
    return job.catch_up(stream_table(spark, data_dir, DAILY_REPORTS))


def stream_case_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each location reached 100, 1,000, 10,000 and 100,000 cases."""
    job = CaseMilestonesJob(spark, unique_folder_path(spark, "live-milestones"))
    return job.catch_up(stream_table(spark, data_dir, DAILY_REPORTS))


def stream_latest_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revised figures, handling duplicate and out-of-order revisions."""
    job = LatestRevisionsJob(spark, unique_folder_path(spark, "live-revisions"))
    return job.catch_up(stream_table(spark, data_dir, REPORT_REVISIONS))
