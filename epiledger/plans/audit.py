"""Audit of the input lines that each published report counts or silently drops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiledger.operators.lines import (
    DAILY_FIELDS,
    DAILY_HEADER,
    parse_daily_lines,
    parse_rate_lines,
)
from epiledger.study import STUDY_WINDOW, DateRange

COUNTED = "counted"


def audit_lines(
    lines: DataFrame,
    populations: DataFrame,
    death_range: DateRange,
    window: DateRange = STUDY_WINDOW,
) -> DataFrame:
    """Count `lines` per `report` and `outcome`, which is `counted` or the first drop reason.

    `death_range` is the death report's date range. Each report's outcomes sum to the total line
    count, so the result explains discrepancies between reports and shows when a sender's format
    starts causing data loss.
    """
    decimal_cases = parse_rate_lines(lines).select(
        "line_text", F.col("new_cases").alias("decimal_cases")
    )
    non_data_reason = F.when(~F.col("is_data"), "header_or_blank")
    common_reason = non_data_reason.when(F.col("report_date").isNull(), "bad_date")
    drop_reasons = {
        "total_cases": common_reason.when(
            ~window.contains("report_date"), "out_of_range"
        )
        .when(F.col("field_count") != DAILY_FIELDS, "wrong_field_count")
        .when(F.col("new_cases").isNull(), "bad_count"),
        "total_deaths": common_reason.when(
            ~death_range.contains("report_date"), "out_of_range"
        )
        .when(F.col("line_text").contains(DAILY_HEADER), "taken_for_header")
        .when(F.col("new_deaths").isNull(), "bad_count"),
        "cases_per_million": F.when(
            F.isnull("decimal_cases"), non_data_reason.otherwise("bad_count")
        ),
    }
    no_population_reason = F.when(F.col("population").isNull(), "no_population")
    return (
        parse_daily_lines(decimal_cases)
        .withColumns(drop_reasons)
        .groupBy("location", *drop_reasons)
        .count()
        .join(populations, "location", "left")
        .withColumn(
            "cases_per_million", F.coalesce("cases_per_million", no_population_reason)
        )
        .unpivot("count", list(drop_reasons), "report", "outcome")
        .fillna(COUNTED, "outcome")
        .groupBy("report", "outcome")
        .agg(F.sum("count").alias("lines"))
    )
