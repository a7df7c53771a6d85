"""Population register checks: conflicts, and coverage gaps that affect the per-million report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiledger.functions.measures import total
from epiledger.operators.filters import drop_nulls
from epiledger.operators.population import filter_valid_entries


def population_lookup(register: DataFrame) -> DataFrame:
    """Return each location's last valid entry, valid entry count and population conflict flag."""
    return (
        filter_valid_entries(register)
        .groupBy("location")
        .agg(
            F.max("row_no").alias("row_no"),
            F.max_by("continent", "row_no").alias("continent"),
            F.max_by("population", "row_no").alias("population"),
            F.count("*").alias("candidates"),
            (F.min("population") != F.max("population")).alias("conflicting"),
        )
    )


def population_coverage(reports: DataFrame, register: DataFrame) -> DataFrame:
    """Return the coverage status, row count and case total for each location in either table."""
    reported = (
        drop_nulls(reports, "location")
        .groupBy("location")
        .agg(F.count("*").alias("report_rows"), total("new_cases").alias("total_cases"))
    )
    valid_row_no = F.when(F.col("population").isNotNull(), F.col("row_no"))
    registered = (
        drop_nulls(register, "location")
        .groupBy("location")
        .agg(
            F.count("*").alias("entries"),
            F.max_by("population", valid_row_no).alias("people"),
        )
    )
    status = (
        F.when(F.col("report_rows").isNull(), "no_reports")
        .when(F.col("entries").isNull(), "not_listed")
        .when(F.col("people").isNull(), "no_population")
        .when(F.col("people") <= 0, "not_positive")
        .otherwise("ok")
    )
    return reported.join(registered, "location", "full").select(
        "location",
        status.alias("status"),
        *(F.zeroifnull(name).alias(name) for name in ("report_rows", "total_cases")),
    )
