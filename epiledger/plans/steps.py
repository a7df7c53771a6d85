"""Individual steps of the report pipelines, each run in isolation over a data directory.

Use these to debug a published figure by inspecting one step's output for the full input: which
lines it drops, how it parses a field, which population it selects, or what a text round trip
preserves.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiledger.functions import parsing
from epiledger.functions.measures import per_million
from epiledger.ingest.population_file import population_entries, read_population_lines
from epiledger.operators import filters, lines, population
from epiledger.operators.lines import TYPED_COLUMNS
from epiledger.operators.skew import lookup_join
from epiledger.operators.totals import sum_by_location
from epiledger.plans.file_jobs import OutputLayout, publish_escaped
from epiledger.plans.queries import DEATH_REPORT_RANGE
from epiledger.sources.archive import restore_daily_files, restore_population_file
from epiledger.sources.lines import read_lines
from epiledger.sources.tables import (
    DAILY_LINES,
    DAILY_REPORTS,
    POPULATION_LINES,
    POPULATIONS,
)
from epiledger.study import NON_COUNTRIES, STUDY_WINDOW, parse_date_range
from epiledger.workspace import unique_folder_path

_LINE_KEY = ("file_id", "line_no")


def scan_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read report files as the case report does: four-field lines with integer counts."""
    parsed = lines.data_lines(read_lines(spark, restore_daily_files(spark, data_dir)))
    return lines.filter_by_field_count(parsed, lines.DAILY_FIELDS).select(
        *TYPED_COLUMNS
    )


def scan_daily_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a report directory as the per-million report does: all data lines, decimal counts."""
    raw_lines = read_lines(spark, restore_daily_files(spark, data_dir))
    parsed = lines.parse_daily_lines(raw_lines, parse_count=parsing.parse_number)
    return parsed.filter("is_data").select(*TYPED_COLUMNS)


def scan_populations_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the population file as quoted CSV, keeping each entry's position in the file."""
    path = restore_population_file(spark, data_dir)
    return population_entries(read_population_lines(spark, path))


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report line's field count and the raw text of its first four fields."""
    fields = parsing.split_fields(F.col("line_text"))
    names = ("date_text", "location", "cases_text", "deaths_text")
    return DAILY_LINES.read(spark, data_dir).select(
        *_LINE_KEY,
        F.size(fields).alias("field_count"),
        *(F.get(fields, index).alias(name) for index, name in enumerate(names)),
    )


def match_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each report line is treated as a header or as a non-country location."""
    return lines.parse_daily_lines(
        DAILY_LINES.read(spark, data_dir), "location", "is_data"
    ).select(
        *_LINE_KEY,
        "is_data",
        F.col("line_text").contains(lines.DAILY_HEADER).alias("holds_header_word"),
        F.col("location").isin(*NON_COUNTRIES).alias("is_non_country"),
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed date of each report line."""
    day = parsing.parse_date(F.col("date_text"))
    return split_fields(spark, data_dir).select(
        *_LINE_KEY, "date_text", day.alias("report_date")
    )


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's cases as raw text, an integer (for totals) and a decimal (for rates)."""
    text = F.col("cases_text")
    return split_fields(spark, data_dir).select(
        *_LINE_KEY,
        text,
        parsing.parse_integer(text).alias("whole_cases"),
        parsing.parse_number(text).alias("decimal_cases"),
    )


def compare_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per report date and flag whether the case and death reports include that date."""
    by_date = DAILY_REPORTS.read(spark, data_dir).groupBy("report_date")
    return by_date.agg(
        F.count("*").alias("report_rows"),
        STUDY_WINDOW.contains("report_date").alias("in_study_window"),
        parse_date_range(*DEATH_REPORT_RANGE)
        .contains("report_date")
        .alias("in_death_report"),
    )


def filter_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop headers and blank lines from the report lines."""
    parsed = lines.parse_daily_lines(DAILY_LINES.read(spark, data_dir), "is_data")
    return parsed.filter("is_data").select(*_LINE_KEY, "line_text")


def filter_field_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep report lines that have exactly four fields."""
    parsed = lines.parse_daily_lines(DAILY_LINES.read(spark, data_dir), "field_count")
    return lines.filter_by_field_count(parsed, lines.DAILY_FIELDS).select(
        *_LINE_KEY, "line_text"
    )


def filter_unparsable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep report lines whose date, location and counts all parse successfully."""
    parsed = lines.parse_daily_lines(DAILY_LINES.read(spark, data_dir))
    return filters.drop_nulls(parsed, *TYPED_COLUMNS).select(*_LINE_KEY, *TYPED_COLUMNS)


def filter_study_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep reports dated within the study window."""
    return filters.filter_by_date_range(DAILY_REPORTS.read(spark, data_dir))


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep reports dated within the validated range of the standard death report."""
    date_range = parse_date_range(*DEATH_REPORT_RANGE)
    return filters.filter_by_date_range(DAILY_REPORTS.read(spark, data_dir), date_range)


def filter_exclude_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep country reports, excluding World and International."""
    return filters.filter_countries(DAILY_REPORTS.read(spark, data_dir))


def project_location_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the location and cases of each line included in the case report."""
    case_lines = lines.parse_case_lines(DAILY_LINES.read(spark, data_dir))
    return filters.drop_nulls(case_lines, "new_cases").select("location", "new_cases")


def filter_valid_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the population file entries that are valid for the per-million report."""
    entries = lines.plain_population_entries(POPULATION_LINES.read(spark, data_dir))
    return population.filter_valid_entries(entries)


def dedup_population_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the last valid population per location, as the per-million report does."""
    return population.latest_populations(
        filter_valid_populations(spark, data_dir), "line_no"
    )


def agg_sum_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum integer case counts per location over all typed reports."""
    return sum_by_location(
        DAILY_REPORTS.read(spark, data_dir), "new_cases", "total_cases"
    )


def agg_sum_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cases per location over all report lines, including fractional counts."""
    parsed = lines.parse_rate_lines(DAILY_LINES.read(spark, data_dir))
    return sum_by_location(parsed, "new_cases", "total_cases")


def agg_sum_partial_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum deaths per location over all typed reports, using partial and final aggregation."""
    return sum_by_location(
        DAILY_REPORTS.read(spark, data_dir), "new_deaths", "total_deaths"
    )


def join_totals_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join case totals to populations, dropping locations without a population."""
    register = POPULATIONS.read(spark, data_dir)
    return population.with_population(agg_sum_long(spark, data_dir), register)


def join_daily_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each report row to its location's population, dropping unmatched rows."""
    populations = population.latest_populations(POPULATIONS.read(spark, data_dir))
    return lookup_join(DAILY_REPORTS.read(spark, data_dir), populations, ["location"])


def scale_per_million(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cases per million for each location, keeping the case total and population."""
    totals = join_totals_population(spark, data_dir)
    return totals.withColumn("cases_per_million", per_million("total_cases"))


def sort_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort case totals by location in ascending UTF-8 byte order, as in a published report."""
    return agg_sum_long(spark, data_dir).orderBy("location")


def sink_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write case totals as sorted TSV and read them back."""
    totals = agg_sum_long(spark, data_dir)
    return publish_escaped(
        totals, unique_folder_path(spark, "tabs"), OutputLayout.SORTED_PARTS
    )


def sink_tuple_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-million rates as tuple-formatted text and read them back."""
    rates = scale_per_million(spark, data_dir).select("location", "cases_per_million")
    return publish_escaped(
        rates, unique_folder_path(spark, "tuples"), OutputLayout.TUPLES
    )


def sink_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write totals for all locations, overwrite them with country totals and read the result."""
    folder = unique_folder_path(spark, "republished")
    totals = agg_sum_long(spark, data_dir)
    publish_escaped(totals, folder, OutputLayout.TUPLES)
    return publish_escaped(
        filters.filter_countries(totals), folder, OutputLayout.TUPLES
    )
