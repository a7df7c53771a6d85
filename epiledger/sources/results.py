"""Parse published reports back into typed rows; the inverse of `epiledger.sinks.text`.

Location names may contain the separator but values never do, so lines are split on the last one.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiledger.functions.parsing import strip_first_and_last
from epiledger.sources.lines import read_lines


def read_tab_report(
    spark: SparkSession, folder: str, measure: str, data_type: str
) -> DataFrame:
    """Parse `location<TAB>value` lines into `location` and a column named by `measure`."""
    columns = _location_and_value(F.col("line_text"), "\t", measure, data_type)
    return read_lines(spark, folder).select(columns)


def read_tuple_report(
    spark: SparkSession, folder: str, measure: str, data_type: str
) -> DataFrame:
    """Parse `(location,value)` lines into `location` and a column named by `measure`."""
    columns = _location_and_value(
        strip_first_and_last(F.col("line_text")), ",", measure, data_type
    )
    return read_lines(spark, folder).select(columns)


def _location_and_value(
    text: Column, separator: str, measure: str, data_type: str
) -> list[Column]:
    value = F.substring_index(text, separator, -1)
    return [
        F.left(text, F.length(text) - F.length(value) - 1).alias("location"),
        F.nullif(value, F.lit("")).cast(data_type).alias(measure),
    ]
