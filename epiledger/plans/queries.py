"""Report queries over a data folder. Each published report is written to a new working folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiledger.operators.lines import lines_without_cases, plain_population_entries
from epiledger.operators.population import latest_populations
from epiledger.operators.skew import lookup_join
from epiledger.plans import audit, combined_run, comparison, export, file_jobs, requests
from epiledger.plans.file_jobs import OutputLayout
from epiledger.sinks.text import write_lines
from epiledger.sources.archive import restore_daily_files, restore_population_file
from epiledger.sources.tables import (
    DAILY_LINES,
    DAILY_REPORTS,
    POPULATION_LINES,
    POPULATIONS,
    RANGE_REQUESTS,
)
from epiledger.study import STUDY_WINDOW, parse_date_range
from epiledger.workspace import materialize, unique_folder_path

# Inclusive date range of the standard death report.
DEATH_REPORT_RANGE = ("2020-03-29", "2020-03-30")


def total_cases_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish total cases per location in the study window, including World and International."""
    return file_jobs.publish_total_cases(
        spark,
        restore_daily_files(spark, data_dir),
        include_world=True,
        output=unique_folder_path(spark, "total-cases"),
    )


def total_cases_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish total cases per country in the study window."""
    return file_jobs.publish_total_cases(
        spark,
        restore_daily_files(spark, data_dir),
        include_world=False,
        output=unique_folder_path(spark, "total-cases"),
    )


def deaths_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish deaths per location for the standard death report's date range."""
    input_path = restore_daily_files(spark, data_dir)
    return file_jobs.publish_deaths_in_range(
        spark, input_path, *DEATH_REPORT_RANGE, unique_folder_path(spark, "deaths")
    )


def deaths_in_range_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish deaths per location for the full study window, in tuple format."""
    return file_jobs.publish_deaths_in_range(
        spark,
        restore_daily_files(spark, data_dir),
        STUDY_WINDOW.start.isoformat(),
        STUDY_WINDOW.end.isoformat(),
        unique_folder_path(spark, "deaths"),
        layout=OutputLayout.TUPLES,
    )


def cases_per_million(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish total reported cases per million inhabitants for each location."""
    return file_jobs.publish_cases_per_million(
        spark,
        restore_daily_files(spark, data_dir),
        restore_population_file(spark, data_dir),
        unique_folder_path(spark, "cases-per-million"),
    )


def cases_per_million_rowwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cases per million as the sum of per-line rates, in tuple format."""
    return file_jobs.publish_cases_per_million(
        spark,
        restore_daily_files(spark, data_dir),
        restore_population_file(spark, data_dir),
        unique_folder_path(spark, "cases-per-million"),
        layout=OutputLayout.TUPLES,
        rowwise=True,
    )


def cases_per_million_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cases per million, parsing the population file as quoted CSV."""
    return file_jobs.publish_cases_per_million(
        spark,
        restore_daily_files(spark, data_dir),
        restore_population_file(spark, data_dir),
        unique_folder_path(spark, "cases-per-million"),
        layout=OutputLayout.SORTED_PARTS,
        quoted=True,
    )


def strict_cases_per_million(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that fail strict parsing, plus the per-million report for valid files."""
    publish = partial(
        file_jobs.publish_cases_per_million,
        spark,
        population_path=restore_population_file(spark, data_dir),
        output=unique_folder_path(spark, "cases-per-million"),
        layout=OutputLayout.TUPLES,
        strict=True,
    )
    # The archive preserves original file ids and line numbers; the restored files do not.
    archive = DAILY_LINES.read(spark, data_dir)
    bad_lines = materialize(lines_without_cases(archive).drop("line_text"))
    try:
        rates = publish(restore_daily_files(spark, data_dir))
    except file_jobs.UnparsableLinesError:
        files, bad_files = (
            lines.select("file_id").distinct() for lines in (archive, bad_lines)
        )
        valid_files = files.join(bad_files, "file_id", "left_anti")
        folder = unique_folder_path(spark, "clean-files")
        write_lines(
            lookup_join(archive, valid_files, ["file_id"]), F.col("line_text"), folder
        )
        rates = publish(folder)
    return bad_lines.unionByName(rates, allowMissingColumns=True)


def report_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines each report includes or drops, broken down by drop reason."""
    entries = plain_population_entries(POPULATION_LINES.read(spark, data_dir))
    return audit.audit_lines(
        DAILY_LINES.read(spark, data_dir),
        latest_populations(entries, order="line_no"),
        parse_date_range(*DEATH_REPORT_RANGE),
    )


def all_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all three reports from the typed tables and return them as one wide DataFrame."""
    start, end = DEATH_REPORT_RANGE
    return combined_run.publish_all_reports(
        spark,
        DAILY_REPORTS.path(data_dir),
        POPULATIONS.path(data_dir),
        include_world=False,
        start=start,
        end=end,
        output=unique_folder_path(spark, "all-reports"),
    )


def compare_result_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the death report as of the end of the study window with the current one."""
    return comparison.publish_and_compare_snapshots(
        DAILY_REPORTS.read(spark, data_dir), unique_folder_path(spark, "editions")
    )


def sorted_series_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily totals for all locations, globally sorted and numbered."""
    return export.export_sorted_series(
        DAILY_REPORTS.read(spark, data_dir), unique_folder_path(spark, "series-export")
    )


def validate_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each requested date range and return it with the rejection reason, if any."""
    validated = requests.validate_requests(RANGE_REQUESTS.read(spark, data_dir))
    return validated.select("request_id", "start_date", "end_date", "status")


def deaths_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute death totals for each valid request."""
    return requests.answer_requests(
        RANGE_REQUESTS.read(spark, data_dir), DAILY_REPORTS.read(spark, data_dir)
    )
