"""Run a report, an ingestion job or a named query from the command line."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from epiledger.catalog import named_queries
from epiledger.ingest import (
    daily_files,
    monthly_totals,
    population_file,
    resends,
    revisions,
)
from epiledger.ingest.consolidation import consolidate_files
from epiledger.ingest.overlaps import find_covered_files
from epiledger.plans import combined_run, comparison, export, file_jobs
from epiledger.plans.file_jobs import OutputLayout, UnparsableLinesError
from epiledger.session import build_session
from epiledger.sinks.folders import (
    UnsafeOutputError,
    ensure_no_input_overlap,
    write_table,
)
from epiledger.sources.feeds import stream_lines, stream_table
from epiledger.sources.lines import read_lines, read_numbered_lines
from epiledger.sources.tables import DAILY_REPORTS, POPULATIONS, REPORT_REVISIONS
from epiledger.streaming.milestones import CaseMilestonesJob
from epiledger.streaming.repeats import DeduplicateReportsJob, LatestRevisionsJob
from epiledger.streaming.totals import (
    CasesPerMillionJob,
    TotalCasesJob,
    WeeklyDeathsJob,
)
from epiledger.study import InvalidDateRangeError

EXIT_REJECTED = 2

# Maps each streaming job name to its job class, source table and any lookup tables.
_FEED_JOBS = {
    "weekly-deaths": (WeeklyDeathsJob, DAILY_REPORTS),
    "cases-per-million": (CasesPerMillionJob, DAILY_REPORTS, POPULATIONS),
    "distinct-reports": (DeduplicateReportsJob, DAILY_REPORTS),
    "milestones": (CaseMilestonesJob, DAILY_REPORTS),
    "latest-revisions": (LatestRevisionsJob, REPORT_REVISIONS),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = vars(_parser().parse_args(argv))
    command = arguments.pop("command")
    job = arguments.pop("job", None)
    if command == "list":
        for name, query in named_queries().items():
            print(f"{name}: {query.__doc__}")
        return 0
    try:
        job(build_session(f"epiledger {command}"), **arguments)
    except (InvalidDateRangeError, UnparsableLinesError, UnsafeOutputError) as error:
        print(f"refused: {error}", file=sys.stderr)
        return EXIT_REJECTED
    return 0


def load_files(spark: SparkSession, input_path: str, output: str) -> None:
    """Load every data line of the report files into a table partitioned by date."""
    ensure_no_input_overlap(spark, output, input_path)
    daily_files.load_daily_lines(read_lines(spark, input_path), output)


def vet_files(spark: SparkSession, input_path: str, output: str) -> None:
    """Load valid report files, quarantine invalid lines, and list duplicates and overlaps."""
    ensure_no_input_overlap(spark, output, input_path)
    lines = read_numbered_lines(spark, input_path)
    write_table(
        daily_files.load_valid_files(lines, f"{output}/table"), f"{output}/accounts"
    )
    daily_files.quarantine_lines(lines, f"{output}/quarantine")
    write_table(resends.find_resent_files(lines), f"{output}/copies")
    write_table(find_covered_files(lines), f"{output}/overlaps")


def load_populations(spark: SparkSession, input_path: str, output: str) -> None:
    """Load the population file as quoted CSV and quarantine rejected lines."""
    ensure_no_input_overlap(spark, output, input_path)
    lines = population_file.read_population_lines(spark, input_path)
    population_file.load_population_lines(
        lines, f"{output}/table", f"{output}/quarantine"
    )


def refresh_total_cases(spark: SparkSession, input_path: str, output: str) -> None:
    """Process report files added since the last run and publish the updated totals."""
    ensure_no_input_overlap(spark, output, input_path)
    totals = TotalCasesJob(spark, f"{output}/stream").catch_up(
        stream_lines(spark, input_path)
    )
    file_jobs.publish(
        totals.drop("counted_lines"), f"{output}/report", OutputLayout.SORTED_PARTS
    )


def catch_up(spark: SparkSession, feed_job: str, data_dir: str, output: str) -> None:
    """Run a streaming job on new source files and update its output table."""
    ensure_no_input_overlap(spark, output, data_dir)
    job_class, source_table, *lookup_tables = _FEED_JOBS[feed_job]
    job = job_class(
        spark, output, *(table.read(spark, data_dir) for table in lookup_tables)
    )
    job.catch_up(stream_table(spark, data_dir, source_table))


def merge_revisions(spark: SparkSession, data_dir: str, output: str) -> None:
    """Update the stored daily counts from the reports and merge the revisions."""
    ensure_no_input_overlap(spark, output, data_dir)
    revisions.merge_revisions(
        DAILY_REPORTS.read(spark, data_dir),
        REPORT_REVISIONS.read(spark, data_dir),
        output,
    )


def add_months(spark: SparkSession, reports_path: str, output: str) -> None:
    """Incrementally update the monthly totals without recomputing closed months."""
    ensure_no_input_overlap(spark, output, reports_path)
    monthly_totals.update_monthly_totals(
        DAILY_REPORTS.read_path(spark, reports_path), output
    )


def export_series(spark: SparkSession, reports_path: str, output: str) -> None:
    """Export all daily counts as text files, globally sorted by location and date."""
    ensure_no_input_overlap(spark, output, reports_path)
    export.export_sorted_series(DAILY_REPORTS.read_path(spark, reports_path), output)


def compare(spark: SparkSession, earlier: str, later: str, output: str) -> None:
    """Write the per-location differences between two published death reports."""
    ensure_no_input_overlap(spark, output, earlier, later)
    write_table(comparison.compare_folders(spark, earlier, later), output)


def store_query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a named query on a data directory and write its result as Parquet."""
    ensure_no_input_overlap(spark, output, data_dir)
    write_table(named_queries()[name](spark, data_dir), output)


def _parse_bool(text: str) -> bool:
    if text not in ("true", "false"):
        raise argparse.ArgumentTypeError("must be true or false")
    return text == "true"


_ARGUMENTS = {
    "input_path": {"help": "a text file, a folder of them or a glob"},
    "population_path": {"help": "the population file"},
    "reports_path": {"help": "the Parquet table of daily reports"},
    "register_path": {"help": "the Parquet table of populations"},
    "include_world": {
        "type": _parse_bool,
        "help": "true or false: keep World and International",
    },
    "start": {"help": "the first day, as year-month-day"},
    "end": {"help": "the last day, as year-month-day"},
    "earlier": {"help": "a tab-separated report"},
    "later": {"help": "a report in tuple text"},
    "feed_job": {"choices": list(_FEED_JOBS)},
    "name": {
        "choices": list(named_queries()),
        "metavar": "name",
        "help": "see the list command",
    },
    "data_dir": {"help": "the folder that holds the Parquet tables"},
    "output": {"help": "the folder to write to"},
    "--layout": {
        "type": OutputLayout,
        "choices": list(OutputLayout),
        "default": OutputLayout.SORTED_FILE,
    },
    "--strict": {"action": "store_true", "help": "fail on an unreadable count"},
    "--rowwise": {"action": "store_true", "help": "scale each line before summing"},
    "--quoted": {
        "action": "store_true",
        "help": "read the population file as quoted CSV",
    },
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="epiledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, job: Callable[..., object], arguments: str) -> None:
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    add_command(
        "total-cases",
        file_jobs.publish_total_cases,
        "input_path include_world output --layout --strict",
    )
    add_command(
        "deaths",
        file_jobs.publish_deaths_in_range,
        "input_path start end output --layout --strict",
    )
    add_command(
        "cases-per-million",
        file_jobs.publish_cases_per_million,
        "input_path population_path output --layout --rowwise --quoted --strict",
    )
    add_command(
        "all-reports",
        combined_run.publish_all_reports,
        "reports_path register_path include_world start end output",
    )
    add_command("refresh-total-cases", refresh_total_cases, "input_path output")
    add_command("export-series", export_series, "reports_path output")
    add_command("compare", compare, "earlier later output")
    add_command("load-files", load_files, "input_path output")
    add_command("vet-files", vet_files, "input_path output")
    add_command("consolidate", consolidate_files, "input_path output")
    add_command("load-populations", load_populations, "input_path output")
    add_command("merge-revisions", merge_revisions, "data_dir output")
    add_command("monthly-totals", add_months, "reports_path output")
    add_command("catch-up", catch_up, "feed_job data_dir output")
    add_command("query", store_query, "name data_dir output")
    subparsers.add_parser("list", help="List the named queries.")
    return parser
