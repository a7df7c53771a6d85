"""Row filters for reports. On stored tables, all are pushed down to the Parquet scan."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiledger.study import NON_COUNTRIES, STUDY_WINDOW, DateRange


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this is pushed down."""
    return df.filter(reduce(and_, (F.col(name).isNotNull() for name in columns)))


def filter_by_date_range(
    df: DataFrame, date_range: DateRange = STUDY_WINDOW
) -> DataFrame:
    """Keep rows whose `report_date` is within `date_range`."""
    return df.filter(date_range.contains("report_date"))


def filter_countries(df: DataFrame) -> DataFrame:
    """Drop rows whose location is World, International or null."""
    return df.filter(~F.col("location").isin(*NON_COUNTRIES))


def fail_if_unparsable(parsed: DataFrame, column: str) -> DataFrame:
    """Fail the job if the parsed `column` is null, including the raw line in the error."""
    error_message = F.concat(F.lit(f"unreadable {column} in line: "), "line_text")
    return parsed.withColumn(column, F.coalesce(column, F.raise_error(error_message)))
