from datetime import date

import pytest
from pyspark.sql import functions as F

from epiledger.functions import parsing
from epiledger.study import (
    DateRange,
    InvalidDateRangeError,
    RejectionReason,
    parse_date_range,
)


def assert_parses_to(spark, parser, expected: dict):
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(input_df.select("text", parser(F.col("text"))).collect()) == expected


def test_split_fields_drops_only_trailing_empty_fields(spark):
    expected = {
        "a,,b,,": ["a", "", "b"],
        ",a": ["", "a"],
        '"a,b", ': ['"a', 'b"', " "],
        ",,,": [],
        "": [],
    }
    assert_parses_to(spark, parsing.split_fields, expected)


def test_split_quoted_fields(spark):
    long_field = 'x"' * 20_000
    expected = {
        'a,"b,c",,"say ""ah""",': ["a", "b,c", "", 'say "ah"', ""],
        '"",""""': ["", '"'],
        '"' + long_field.replace('"', '""') + '"': [long_field],
        **dict.fromkeys(['"open,b', 'a"b,c', '"a"b,c', ' "a",b', '"a""']),
    }
    assert_parses_to(spark, parsing.split_quoted_fields, expected)


def test_parse_date(spark):
    expected = {
        "2020-02-29": date(2020, 2, 29),
        "2020-3-5": date(2020, 3, 5),
        **dict.fromkeys(
            ["2019-02-29", "2020-04", "2020-03-05T00:00", "2020-03-05\n", "", None]
        ),
        **dict.fromkeys(
            [" 2020-03-05", "20-3-5", "0000-01-01", "+2020-03-05", "２０２０-03-05"]
        ),
    }
    assert_parses_to(spark, parsing.parse_date, expected)


def test_parse_integer(spark):
    expected = {
        "+12": 12,
        "-007": -7,
        "0" * 30 + "1": 1,
        str(-(2**63)): -(2**63),
        **dict.fromkeys([str(2**63), " 12", "12.0", "1e2", "-", "", "١٢", None]),
    }
    assert_parses_to(spark, parsing.parse_integer, expected)


def test_parse_number(spark):
    expected = {
        " 12 ": 12.0,
        "-.5": -0.5,
        "3.": 3.0,
        "1.234E+03": 1234.0,
        **dict.fromkeys(["NaN", "inf", "1e999", "1,234", "1d", "0x1p3"]),
        **dict.fromkeys(["\t1", ".", "1e", "", None]),
    }
    assert_parses_to(spark, parsing.parse_number, expected)


def test_parse_date_range_accepts_single_day_and_full_study_window():
    assert parse_date_range("2020-3-3", "2020-03-03") == DateRange(
        date(2020, 3, 3), date(2020, 3, 3)
    )
    assert parse_date_range("2020-01-01", "2020-04-08").days == 99


@pytest.mark.parametrize(
    "start, end, reason",
    [
        ("2020/03/01", "2020-03-02", RejectionReason.INVALID_DATE),
        ("2021-01-01", "2020-02-30", RejectionReason.INVALID_DATE),
        ("2020-03-01", "2020-03-02\n", RejectionReason.INVALID_DATE),
        ("2020-03-30", "2020-03-29", RejectionReason.START_AFTER_END),
        ("2021-01-01", "2019-01-01", RejectionReason.START_AFTER_END),
        ("2019-12-31", "2020-04-08", RejectionReason.OUT_OF_RANGE),
        ("2020-01-01", "2020-04-09", RejectionReason.OUT_OF_RANGE),
    ],
)
def test_parse_date_range_reports_first_validation_failure(start, end, reason):
    with pytest.raises(InvalidDateRangeError) as exc_info:
        parse_date_range(start, end)
    assert exc_info.value.reason is reason
