"""Strict parsers for comma-separated fields. Invalid input yields null.

Spark's casts alone are too permissive: they accept `2020-04` and `2020-03-05T00:00` as dates, ` 12`
as an integer and `NaN` as a number. Each parser therefore requires a full regex match before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
YEAR_PATTERN = r"[0-9]{4}"
INTEGER_PATTERN = r"[+-]?[0-9]+"
NUMBER_PATTERN = r" *[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *"
# A CSV field is either fully quoted, with inner quotes doubled, or contains no quotes.
QUOTED_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_fields(line: Column) -> Column:
    """Split on every comma, treating quotes as literal text, and drop trailing empty fields."""
    # Trimming costs more than splitting, and few lines need it.
    trimmed = F.when(line.endswith(","), F.rtrim(line, F.lit(","))).otherwise(line)
    return F.when(trimmed == "", F.array()).otherwise(F.split(trimmed, ","))


def first_field(line: Column) -> Column:
    """Return the text before the first comma without splitting the line."""
    return F.substring_index(line, ",", 1)


def split_quoted_fields(line: Column) -> Column:
    """Split a CSV record into unquoted fields, or return null if its quoting is invalid."""
    well_formed = _matches(line, f"{QUOTED_FIELD_PATTERN}(?:,{QUOTED_FIELD_PATTERN})*+")
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({QUOTED_FIELD_PATTERN}),")
    )
    return F.when(well_formed, F.transform(fields, _unquote))


def parse_date(text: Column) -> Column:
    """Parse a valid year-month-day date; zero-padding of the month and day is optional."""
    return F.when(_matches(text, DATE_PATTERN), text.try_cast("date"))


def parse_year(text: Column) -> Column:
    """Parse a four-digit year."""
    return F.when(_matches(text, YEAR_PATTERN), text.try_cast("int"))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer consisting only of an optional sign and digits."""
    return F.when(_matches(text, INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, allowing a fraction, an exponent and surrounding spaces."""
    number = F.when(_matches(text, NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def strip_first_and_last(text: Column) -> Column:
    """Remove the first and last characters."""
    return F.substring(text, 2, F.length(text) - 2)


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _unquote(field: Column) -> Column:
    unescaped = F.replace(strip_first_and_last(field), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)
