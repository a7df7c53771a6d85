"""Date expressions for reports, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(date_col: Column | str = "report_date") -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def month_start(date_col: Column | str = "report_date") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def days_since(origin: date, date_col: Column | str = "report_date") -> Column:
    """Return the calendar days from `origin` to `date_col`, negative for dates before `origin`."""
    return F.datediff(date_col, F.lit(origin))


def arrival_day() -> Column:
    """Return the date on which a report was received."""
    return F.col("received_at").cast("date")


def delay_days() -> Column:
    """Return the reporting delay in calendar days, from report date to arrival date."""
    return F.datediff(arrival_day(), "report_date")


def received_before(cutoff_date: date) -> Column:
    """Return whether a report was received before the start of `cutoff_date`."""
    return F.col("received_at") < F.lit(cutoff_date).cast("timestamp_ntz")
