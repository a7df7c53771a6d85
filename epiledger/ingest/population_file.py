"""Load the population file as quoted CSV, preserving records that a plain comma split would lose."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiledger.functions.parsing import (
    first_field,
    parse_number,
    parse_year,
    split_quoted_fields,
)
from epiledger.operators.lines import (
    POPULATION_FIELDS,
    POPULATION_HEADER,
    with_parsed_fields,
)
from epiledger.operators.ordering import with_global_row_number
from epiledger.sinks.folders import (
    ensure_no_input_overlap,
    overwrite_table,
    write_table,
)
from epiledger.sources.lines import read_ordered_lines


def read_population_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read population lines with their `line_no`, treating a folder as one multi-part file."""
    return with_global_row_number(
        read_ordered_lines(spark, path), ["place"], "line_no"
    ).drop("place")


def load_population_lines(
    numbered_lines: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Quarantine rejected lines, then write and return the typed records."""
    ensure_no_input_overlap(numbered_lines.sparkSession, quarantine_path, table_path)
    write_table(rejected_lines(numbered_lines), quarantine_path)
    return overwrite_table(population_entries(numbered_lines), table_path)


def population_entries(lines: DataFrame) -> DataFrame:
    """Parse well-formed records into typed columns; empty or unparseable fields become null."""
    source_name, location, continent, year, population = (
        F.nullif(F.get("fields", index), F.lit(""))
        for index in range(POPULATION_FIELDS)
    )
    return (
        _parse_records(lines)
        .filter(F.col("reason").isNull())
        .select(
            *lines.drop("line_text").columns,
            source_name.alias("countries_and_territories"),
            location.alias("location"),
            continent.alias("continent"),
            parse_year(year).alias("population_year"),
            parse_number(population).alias("population"),
        )
    )


def rejected_lines(numbered_lines: DataFrame) -> DataFrame:
    """Return records with invalid quoting or a field count other than five, with the `reason`."""
    rejected = _parse_records(numbered_lines).filter(F.col("reason").isNotNull())
    return rejected.select("line_no", "line_text", "reason")


def _parse_records(lines: DataFrame) -> DataFrame:
    """Drop empty lines and headers, then add the parsed `fields` and any rejection `reason`."""
    line = F.col("line_text")
    is_header = first_field(line).isin(POPULATION_HEADER, f'"{POPULATION_HEADER}"')
    records = lines.filter((line != "") & ~is_header)
    reason = (
        F.when(F.col("fields").isNull(), "bad_quoting")
        .when(F.size("fields") < POPULATION_FIELDS, "too_few_fields")
        .when(F.size("fields") > POPULATION_FIELDS, "too_many_fields")
    )
    return with_parsed_fields(records, fields=split_quoted_fields(line)).withColumn(
        "reason", reason
    )
