"""Overwrite safety checks for output folders, and Parquet writers that apply them."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from epiledger.filesystem import StoredPath

# Matches the entries a Spark write creates: data files, partition folders, markers, their checksums
# and staging folders left by an interrupted write.
_OUTPUT_ENTRY_PATTERN = re.compile(
    r"\.?(part-.*|\w+=.*|_SUCCESS.*|_temporary|spark-staging-.*|__magic.*)"
)


class UnsafeOutputError(ValueError):
    """Raised when a write would destroy data other than previous output."""


def ensure_no_input_overlap(spark: SparkSession, output: str, *inputs: str) -> None:
    """Raise `UnsafeOutputError` if `output` equals, contains or is inside any input path."""
    for path in inputs:
        if StoredPath(spark, output).overlaps(StoredPath(spark, path)):
            raise UnsafeOutputError(f"the output {output} overlaps {path}")


def safe_overwrite_writer(rows: DataFrame, folder: str) -> DataFrameWriter:
    """Return a writer that overwrites only previous output in `folder`, complete or partial."""
    target = StoredPath(rows.sparkSession, folder)
    names = target.names()
    unexpected = [name for name in names if not _OUTPUT_ENTRY_PATTERN.fullmatch(name)]
    if unexpected:
        raise UnsafeOutputError(
            f"{folder} holds {unexpected[0]}, which is not part of an earlier result"
        )
    if names and target.holds_any(rows.inputFiles()):
        raise UnsafeOutputError(
            f"{folder} holds input of the rows that would replace it"
        )
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def write_table(rows: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Write rows as a Parquet table, optionally partitioned by the `partition_by` columns."""
    safe_overwrite_writer(rows, folder).partitionBy(*partition_by).parquet(folder)


def overwrite_table(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write rows with `write_table` and read the table back."""
    write_table(rows, folder, partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(folder).select(rows.columns)
    )
