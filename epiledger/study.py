"""Study definitions: the date window, special locations and date range validation."""

import re
from dataclasses import dataclass
from datetime import date, timedelta
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

from epiledger.functions.parsing import DATE_PATTERN

# Locations that are not countries: the source's own daily total, and cases outside any country.
WORLD = "World"
INTERNATIONAL = "International"
NON_COUNTRIES = (WORLD, INTERNATIONAL)


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of dates from `start` to `end`."""

    start: date
    end: date

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    @property
    def day_after(self) -> date:
        return self.end + timedelta(days=1)

    def contains(self, column: str) -> Column:
        """Return whether a date column is within the range, or null for a null date."""
        return F.col(column).between(self.start, self.end)


STUDY_WINDOW = DateRange(date(2020, 1, 1), date(2020, 4, 8))


class RejectionReason(StrEnum):
    """Reasons for rejecting a requested date range, in validation order."""

    INVALID_DATE = "invalid_date"
    START_AFTER_END = "start_after_end"
    OUT_OF_RANGE = "out_of_range"


class InvalidDateRangeError(ValueError):
    """Raised when a requested date range fails the validation rule identified by `reason`."""

    def __init__(self, reason: RejectionReason, detail: str):
        super().__init__(f"{reason}: {detail}")
        self.reason = reason


def parse_date_range(
    start: str, end: str, window: DateRange = STUDY_WINDOW
) -> DateRange:
    """Parse an inclusive date range. A range extending beyond `window` is rejected, not clamped."""
    start_date = _parse_date(start)
    end_date = _parse_date(end)
    if start_date > end_date:
        raise InvalidDateRangeError(
            RejectionReason.START_AFTER_END, f"{start_date} is after {end_date}"
        )
    if start_date < window.start or end_date > window.end:
        raise InvalidDateRangeError(
            RejectionReason.OUT_OF_RANGE,
            f"both dates must lie from {window.start} to {window.end}",
        )
    return DateRange(start_date, end_date)


def _parse_date(text: str) -> date:
    if not re.fullmatch(DATE_PATTERN, text):
        raise InvalidDateRangeError(
            RejectionReason.INVALID_DATE, f"{text!r} is not written year-month-day"
        )
    try:
        return date(*map(int, text.split("-")))
    except ValueError as error:
        raise InvalidDateRangeError(
            RejectionReason.INVALID_DATE, f"{text!r} is not a real day"
        ) from error
