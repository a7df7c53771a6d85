"""Entry points that publish a text report from a file or folder of report lines.

Each job validates its arguments before modifying the output, overwrites any previous result, and
returns the report read back from the written files.
"""

from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiledger.ingest.population_file import population_entries
from epiledger.operators.lines import (
    DAILY_HEADER,
    lines_without_cases,
    plain_population_entries,
    drop_lines_containing,
)
from epiledger.operators.population import latest_populations
from epiledger.plans import line_reports
from epiledger.sinks.folders import ensure_no_input_overlap
from epiledger.sinks.text import escape, unescape, write_tab_report, write_tuple_report
from epiledger.sources.lines import read_lines, read_numbered_lines, read_ordered_lines
from epiledger.sources.results import read_tab_report, read_tuple_report
from epiledger.study import STUDY_WINDOW, DateRange, parse_date_range


class OutputLayout(StrEnum):
    """File layout of a report's output folder."""

    SORTED_FILE = "sorted-file"
    SORTED_PARTS = "sorted-parts"
    TUPLES = "tuples"


class UnparsableLinesError(ValueError):
    """Raised on parse failures in strict mode. `lines` holds each bad line's position and text."""

    def __init__(self, lines: DataFrame):
        first_lines = lines.orderBy("file_id", "line_no").take(5)
        positions = "; ".join(
            f"{line.file_id}, line {line.line_no}" for line in first_lines
        )
        super().__init__(f"unreadable cases, first in {positions}")
        self.lines = lines


def publish_total_cases(
    spark: SparkSession,
    input_path: str,
    include_world: bool,
    output: str,
    *,
    layout: OutputLayout = OutputLayout.SORTED_FILE,
    strict: bool = False,
    window: DateRange = STUDY_WINDOW,
) -> DataFrame:
    """Publish the total cases per location in the study window."""
    ensure_no_input_overlap(spark, output, input_path)
    report = line_reports.total_cases(
        read_lines(spark, input_path), include_world, window, strict
    )
    return publish(report, output, layout)


def publish_deaths_in_range(
    spark: SparkSession,
    input_path: str,
    start: str,
    end: str,
    output: str,
    *,
    layout: OutputLayout = OutputLayout.SORTED_FILE,
    strict: bool = False,
    window: DateRange = STUDY_WINDOW,
) -> DataFrame:
    """Publish the deaths per location within an inclusive date range.

    Raises `InvalidDateRangeError` if the range violates the study's rules.
    """
    date_range = parse_date_range(start, end, window)
    ensure_no_input_overlap(spark, output, input_path)
    report = line_reports.deaths_in_range(
        read_lines(spark, input_path), date_range, strict
    )
    return publish(report, output, layout)


def publish_cases_per_million(
    spark: SparkSession,
    input_path: str,
    population_path: str,
    output: str,
    *,
    layout: OutputLayout = OutputLayout.SORTED_FILE,
    rowwise: bool = False,
    quoted: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Publish each location's cases per million inhabitants.

    `rowwise` scales each line before summing. `quoted` parses the population file as quoted CSV,
    so locations whose entry contains a quoted comma also get a rate. `strict` skips lines
    containing `date` and raises `UnparsableLinesError` if any other line lacks a valid case count.
    """
    ensure_no_input_overlap(spark, output, input_path, population_path)
    lines = read_lines(spark, input_path)
    if strict:
        if not lines_without_cases(lines).isEmpty():
            raise UnparsableLinesError(
                lines_without_cases(read_numbered_lines(spark, input_path))
            )
        lines = drop_lines_containing(lines, DAILY_HEADER)
    compute_rates = (
        line_reports.summed_line_rates if rowwise else line_reports.cases_per_million
    )
    populations = read_populations(spark, population_path, quoted)
    return publish(compute_rates(lines, populations), output, layout)


def read_populations(spark: SparkSession, path: str, quoted: bool = False) -> DataFrame:
    """Read each location's `population` from its last valid line in a population file."""
    parse_entries = population_entries if quoted else plain_population_entries
    return latest_populations(
        parse_entries(read_ordered_lines(spark, path)), order="place"
    )


def publish(report: DataFrame, output: str, layout: OutputLayout) -> DataFrame:
    """Write a report of `location` and one measure, then read it back and return it."""
    if OutputLayout(layout) is OutputLayout.TUPLES:
        write_tuple_report(report, output)
        read_report = read_tuple_report
    else:
        write_tab_report(report, output, single_file=layout == OutputLayout.SORTED_FILE)
        read_report = read_tab_report
    ((measure, data_type),) = report.drop("location").dtypes
    return read_report(report.sparkSession, output, measure, data_type)


def publish_escaped(report: DataFrame, output: str, layout: OutputLayout) -> DataFrame:
    """Like `publish`, but escape location names so that those with line breaks round-trip."""
    location = F.col("location")
    published = publish(report.withColumn("location", escape(location)), output, layout)
    return published.withColumn("location", unescape(location))
