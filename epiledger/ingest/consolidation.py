"""Consolidate a folder of raw deliveries into one clean dataset in the reports' input format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiledger.functions.measures import total_where
from epiledger.ingest.resends import find_resent_files
from epiledger.operators.lines import TYPED_COLUMNS, is_valid_line, parse_daily_lines
from epiledger.operators.skew import lookup_join
from epiledger.sinks.folders import ensure_no_input_overlap, write_table
from epiledger.sinks.text import write_lines
from epiledger.sources.lines import read_deliveries
from epiledger.study import WORLD
from epiledger.workspace import materialize

OUTCOMES = ("used", "resent", "unsound", "stored_world")
_MEASURE_COLUMNS = ("new_cases", "new_deaths", "source_lines")


def consolidate_files(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Write one line per location and day, deduplicating resent files and recomputing World.

    The lines go to `output/edition`. The audit table `output/account` counts every input line
    under one outcome: `used`, `resent`, `unsound` (invalid) or `stored_world`. Both outputs are
    overwritten on each run. Returns the consolidated rows with their `source_lines` counts. A sum
    that overflows 64 bits is left empty, so an extreme value affects only its own day.
    """
    ensure_no_input_overlap(spark, output, input_path)
    lines = read_deliveries(spark, input_path)
    duplicate_files = (
        find_resent_files(lines).filter("is_copy").select("file_id", "is_copy")
    )
    outcome = (
        F.when(F.col("is_copy"), "resent")
        .when(~is_valid_line(), "unsound")
        .when(F.col("location") == WORLD, "stored_world")
        .otherwise("used")
    )
    is_used = F.col("outcome") == "used"
    sums = [
        F.sum(F.col(name).cast("decimal(38, 0)")).alias(name)
        for name in _MEASURE_COLUMNS
    ]
    aggregated = materialize(
        parse_daily_lines(lookup_join(lines, duplicate_files, ["file_id"], "left"))
        .withColumns({"outcome": outcome, "source_lines": F.lit(1)})
        .withColumns({name: F.when(is_used, F.col(name)) for name in TYPED_COLUMNS})
        .groupBy("outcome", "report_date", "location")
        .agg(*sums)
    )

    daily_totals = aggregated.filter(is_used).drop("outcome")
    result = daily_totals.union(
        daily_totals.groupBy("report_date", F.lit(WORLD)).agg(*sums)
    )
    result = result.withColumns(
        {name: F.col(name).try_cast("bigint") for name in _MEASURE_COLUMNS}
    )
    fields = F.array(*(F.col(name).cast("string") for name in TYPED_COLUMNS))
    write_lines(
        result, F.array_join(fields, ",", null_replacement=""), f"{output}/edition"
    )

    counts = (
        total_where(F.col("outcome") == name, "source_lines") for name in OUTCOMES
    )
    audit_summary = aggregated.agg(*(count.cast("bigint") for count in counts)).toDF(
        *OUTCOMES
    )
    write_table(audit_summary, f"{output}/account")
    return result
