"""Read text files as DataFrames of lines. A path can be a file, a folder or a glob.

Report files are read as text rather than CSV: they have no quoting rules, their headers can be
missing or appear mid-file, and which lines the CSV reader treats as malformed depends on the
columns that a query selects.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiledger.filesystem import StoredPath
from epiledger.operators.skew import lookup_join
from epiledger.workspace import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines into a `line_text` column, in no particular order."""
    return spark.read.text(path).withColumnRenamed("value", "line_text")


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines with the `file_id` of their delivery (a top-level file or subfolder)."""
    lines_df = spark.read.text(folder, recursiveFileLookup=True)
    path_parts = F.split(
        F.regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?/", ""), "/"
    )
    delivery_id = F.coalesce(
        F.get(path_parts, StoredPath(spark, folder).depth()), F.lit("")
    )
    return lines_df.select(
        delivery_id.alias("file_id"), F.col("value").alias("line_text")
    )


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines with a `place` sort key that orders by file name, then position in the file.

    A file may be read in several splits. Row IDs are consecutive within a split.
    """
    sort_key = F.struct(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    return spark.read.text(path).select(
        sort_key.alias("place"), F.col("value").alias("line_text")
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines with their file path as `file_id` and a 1-based `line_no`.

    Only the per-split line counts are sorted, so even a very large file is numbered in parallel.
    """
    lines_df = materialize(
        read_ordered_lines(spark, path).select("place.*", "line_text")
    )
    split_key = ["file_id", "split_start"]
    split_stats_df = lines_df.groupBy(split_key).agg(
        F.count("*").alias("lines"), F.max("row_id").alias("last_id")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split_start")
    )
    offsets_df = split_stats_df.select(
        *split_key, (last_line_no - F.col("last_id")).alias("shift")
    )
    return lookup_join(lines_df, offsets_df, split_key).select(
        "file_id", (F.col("row_id") + F.col("shift")).alias("line_no"), "line_text"
    )
