"""Parse raw lines from report and population files into typed columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiledger.functions.parsing import (
    first_field,
    parse_date,
    parse_integer,
    parse_number,
    split_fields,
)
from epiledger.operators.filters import filter_by_date_range
from epiledger.study import STUDY_WINDOW, DateRange

TYPED_COLUMNS = ("report_date", "location", "new_cases", "new_deaths")

# The first header field and the expected field count for each file type.
DAILY_HEADER = "date"
DAILY_FIELDS = 4
POPULATION_HEADER = "countriesAndTerritories"
POPULATION_FIELDS = 5


def parse_daily_lines(
    lines: DataFrame,
    *columns: str,
    parse_count: Callable[[Column], Column] = parse_integer
) -> DataFrame:
    """Add the named fields of `date,location,new_cases,new_deaths`, or all, to every line.

    A missing or unreadable field is null and leaves the others intact. Besides `TYPED_COLUMNS`
    there are `field_count`, and `is_data`, which is false for blank lines and headers. No line is
    dropped: each job decides which faults matter to it.
    """
    line = F.col("line_text")
    fields = split_fields(line)
    parsers = {
        "report_date": lambda: parse_date(first_field(line)),
        "location": lambda: F.get(fields, 1),
        "new_cases": lambda: parse_count(F.get(fields, 2)),
        "new_deaths": lambda: parse_count(F.get(fields, 3)),
        "field_count": lambda: F.size(fields),
        "is_data": lambda: F.coalesce(F.get(fields, 0) != DAILY_HEADER, F.lit(False)),
    }
    return with_parsed_fields(
        lines, **{name: parsers[name]() for name in columns or parsers}
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Parse all report fields, dropping blank lines and headers anywhere in the input."""
    return parse_daily_lines(lines).filter("is_data").drop("is_data")


def is_valid_line() -> Column:
    """Return a predicate for fully parsed lines with exactly four fields, all of them valid."""
    is_parsed = (
        F.isnotnull("report_date")
        & F.isnotnull("new_cases")
        & F.isnotnull("new_deaths")
    )
    return is_parsed & (F.col("field_count") == DAILY_FIELDS)


def filter_lines_by_date_range(lines: DataFrame, date_range: DateRange) -> DataFrame:
    """Keep lines whose `report_date` is within `date_range`, without splitting the others."""
    return filter_by_date_range(parse_daily_lines(lines, "report_date"), date_range)


def parse_case_lines(lines: DataFrame, window: DateRange = STUDY_WINDOW) -> DataFrame:
    """Parse lines for the case report, keeping those with four fields and a date in `window`."""
    in_range = filter_lines_by_date_range(lines, window)
    parsed = parse_daily_lines(in_range, "location", "new_cases", "field_count")
    return filter_by_field_count(parsed, DAILY_FIELDS)


def parse_rate_lines(lines: DataFrame) -> DataFrame:
    """Parse lines for the per-million reports, allowing any date and fractional case counts."""
    return parse_daily_lines(lines, "location", "new_cases", parse_count=parse_number)


def lines_without_cases(lines: DataFrame) -> DataFrame:
    """Return lines with neither the header token nor a numeric case count, including blank ones."""
    parsed = parse_rate_lines(drop_lines_containing(lines, DAILY_HEADER))
    return parsed.filter(F.isnull("new_cases")).select(lines.columns)


def drop_lines_containing(lines: DataFrame, substring: str) -> DataFrame:
    """Drop lines containing `substring` (case-sensitive), to remove headers before splitting."""
    return lines.filter(~F.col("line_text").contains(substring))


def filter_by_field_count(parsed: DataFrame, expected_count: int) -> DataFrame:
    """Keep parsed lines that have exactly `expected_count` fields."""
    return parsed.filter(F.col("field_count") == expected_count)


def plain_population_entries(lines: DataFrame) -> DataFrame:
    """Parse `location` and `population` with a plain comma split that ignores quoting.

    Lines with a quoted comma yield an extra field and are dropped, matching the published
    per-million reports. See `epiledger.ingest.population_file` for quote-aware parsing.
    """
    fields = split_fields(F.col("line_text"))
    parsed = with_parsed_fields(
        drop_lines_containing(lines, POPULATION_HEADER),
        location=F.get(fields, 1),
        population=parse_number(F.get(fields, 4)),
        field_count=F.size(fields),
    )
    return filter_by_field_count(parsed, POPULATION_FIELDS).drop(
        "line_text", "field_count"
    )


def with_parsed_fields(lines: DataFrame, **fields: Column) -> DataFrame:
    """Add columns like `withColumns`, but parse each line once regardless of downstream filters.

    Catalyst pushes filters through a projection by inlining its expressions, so every predicate
    would split the line again, making the scan three times slower. It cannot push them through a
    generator, so a single-row generator serves as an optimization barrier.
    """
    record = F.struct(*(value.alias(name) for name, value in fields.items()))
    return lines.select("*", record.alias("_record")).select(
        *lines.columns, F.inline(F.array("_record"))
    )
