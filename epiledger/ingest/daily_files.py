"""Load raw report lines permissively or all-or-nothing per file, or quarantine malformed ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiledger.functions.measures import total
from epiledger.operators.filters import drop_nulls
from epiledger.operators.lines import (
    DAILY_FIELDS,
    TYPED_COLUMNS,
    data_lines,
    parse_daily_lines,
)
from epiledger.operators.skew import lookup_join
from epiledger.sinks.folders import overwrite_table, write_table
from epiledger.workspace import materialize


def load_daily_lines(lines: DataFrame, table_path: str) -> DataFrame:
    """Write all data lines to a typed table partitioned by `report_date` and return it.

    Unparseable fields become null, so no line is dropped. A rerun overwrites the table.
    """
    rows = data_lines(lines).select(*TYPED_COLUMNS, "field_count")
    # Rebalancing keeps the file count per partition low while splitting skewed dates across tasks.
    return overwrite_table(
        rows.hint("rebalance", "report_date"), table_path, partition_by=["report_date"]
    )


def quarantine_lines(numbered_lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Write and return the malformed data lines with their file ID, line number and `reason`."""
    validated_lines = parse_daily_lines(numbered_lines).select(
        "file_id", "line_no", "line_text", line_error_reason().alias("reason")
    )
    return overwrite_table(drop_nulls(validated_lines, "reason"), quarantine_path)


def load_valid_files(numbered_lines: DataFrame, table_path: str) -> DataFrame:
    """Write typed rows from files with no malformed lines and return a summary of every file.

    The whole table is overwritten, so a restart cannot load a file twice.
    """
    file_summaries = materialize(summarise_files(numbered_lines))
    accepted_files = file_summaries.filter("accepted").select("file_id")
    rows = data_lines(
        lookup_join(numbered_lines, accepted_files, ["file_id"], "left_semi")
    )
    write_table(rows.select("file_id", "line_no", *TYPED_COLUMNS), table_path)
    return file_summaries


def summarise_files(numbered_lines: DataFrame) -> DataFrame:
    """Return each file's data and malformed line counts, `accepted` flag and loaded case total."""
    is_malformed = line_error_reason().isNotNull()
    # Rejected files can contain arbitrary counts, so sum as decimals to avoid overflow.
    cases = F.when(F.col("is_data"), F.col("new_cases").cast("decimal(20, 0)"))
    is_accepted = F.col("bad_lines") == 0
    return (
        parse_daily_lines(numbered_lines)
        .groupBy("file_id")
        .agg(
            F.count_if("is_data").alias("data_lines"),
            F.count_if(is_malformed).alias("bad_lines"),
            F.min(F.when(is_malformed, F.col("line_no"))).alias("first_bad_line"),
            total(cases).alias("cases"),
        )
        .withColumn("accepted", is_accepted)
        .withColumn(
            "loaded_cases",
            F.when(is_accepted, F.col("cases").cast("bigint")).otherwise(0),
        )
        .drop("cases")
    )


def line_error_reason() -> Column:
    """Return a parsed line's first validation error, or null for valid, blank and header lines."""
    reason = (
        F.when(F.col("field_count") < DAILY_FIELDS, "too_few_fields")
        .when(F.col("field_count") > DAILY_FIELDS, "too_many_fields")
        .when(F.col("report_date").isNull(), "bad_date")
        .when(F.col("new_cases").isNull(), "bad_cases")
        .when(F.col("new_deaths").isNull(), "bad_deaths")
    )
    return F.when(F.col("is_data"), reason)
