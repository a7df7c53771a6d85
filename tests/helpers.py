"""Helpers for building test inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from epiledger.operators.skew import BROADCAST_LIMIT_SETTING, ROWS_PER_SALT_SETTING
from epiledger.sources.tables import ALL_TABLES, DAILY_REPORTS, POPULATIONS

# Exercise large-scale code paths on small tables: disable size-based broadcasts and partition
# coalescing, split series across Arrow batches, and treat keys with only a few rows as skewed.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    BROADCAST_LIMIT_SETTING: "-1",
    ROWS_PER_SALT_SETTING: "3",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def day(number: int) -> date:
    """Return the date `number` days after 1 January 2020."""
    return date(2020, 1, 1) + timedelta(days=number)


def make_report(number, location, cases, deaths=0, delay=0) -> tuple:
    """Build a report row dated `day(number)` and received at 20:00, `delay` days later."""
    return (
        day(number),
        location,
        cases,
        deaths,
        datetime.combine(day(number + delay), time(20)),
    )


def make_series(
    location: str, counts: Iterable[float], start_day: int = 0
) -> list[tuple]:
    """Build one report row per case count, on consecutive days."""
    return [
        make_report(start_day + offset, location, int(count))
        for offset, count in enumerate(counts)
    ]


def make_reports_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, DAILY_REPORTS.schema)


def make_register_df(spark: SparkSession, entries: Iterable[tuple]) -> DataFrame:
    """Build a population register from `(location, continent, population)` entries, in order."""
    rows = [
        (row_no, location, location, continent, 2020, float(population))
        for row_no, (location, continent, population) in enumerate(entries)
    ]
    return spark.createDataFrame(rows, POPULATIONS.schema)


def read_output_lines(folder: Path) -> list[str]:
    """Read the lines of a folder's part files in file name order."""
    text = "".join(part.read_bytes().decode() for part in sorted(folder.glob("part-*")))
    return text.split("\n")[:-1]


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run SQL in an in-process DuckDB, with a view for each table in the data directory."""
    connection = duckdb.connect()
    for table in ALL_TABLES:
        connection.read_parquet(table.path(data_dir)).create_view(table.name)
    return connection.execute(sql)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        return value is None, (
            float(f"{value:.6g}") if isinstance(value, float) else value
        )

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=lambda row: tuple(map(sort_key, row)))


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-9)
    return got == wanted
