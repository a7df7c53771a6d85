"""Parquet table definitions for a data directory. Explicit schemas avoid schema inference."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A table stored in a data directory as `NAME.parquet`, either a single file or a folder."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its default path in a data directory."""
        return self.read_path(spark, self.path(data_dir))

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the Parquet data at `path` using this table's schema."""
        return spark.read.schema(self.schema).parquet(path)


# The archive of raw daily report files, one row per line.
DAILY_LINES = Table("daily_lines", "file_id bigint, line_no bigint, line_text string")

# The archive of the raw population file, one row per line.
POPULATION_LINES = Table("population_lines", "line_no bigint, line_text string")

# Increments per reporting office and day. There is no primary key: rows are additive, and
# corrections are negative. All columns except `received_at` are nullable.
DAILY_REPORTS = Table(
    "daily_reports",
    "report_date date, location string, new_cases bigint, new_deaths bigint, "
    "received_at timestamp_ntz",
)

# The population register. A location can have several rows, ordered by `row_no`.
POPULATIONS = Table(
    "populations",
    "row_no bigint, countries_and_territories string, location string, continent string, "
    "population_year int, population double",
)

# Revisions that replace a location's daily totals. Redelivered revisions are exact duplicates.
REPORT_REVISIONS = Table(
    "report_revisions",
    "revision_id bigint, report_date date, location string, new_cases bigint, new_deaths bigint, "
    "withdrawn boolean, revised_at timestamp_ntz",
)

# Requests for one location's deaths in a date range, with the dates as raw input strings.
RANGE_REQUESTS = Table(
    "range_requests",
    "request_id bigint, start_text string, end_text string, location string",
)

ALL_TABLES = (
    DAILY_LINES,
    POPULATION_LINES,
    DAILY_REPORTS,
    POPULATIONS,
    REPORT_REVISIONS,
    RANGE_REQUESTS,
)


def read_subfolders(
    spark: SparkSession, base_path: str, subfolders: Sequence[str], schema: str
) -> DataFrame:
    """Read zero or more subfolders of a table. Partition columns must come last in `schema`."""
    if not subfolders:
        return spark.createDataFrame([], schema).limit(0)
    reader = spark.read.schema(schema).option("basePath", base_path)
    return reader.parquet(*(f"{base_path}/{name}" for name in subfolders))
