"""Restore archived lines to text files so that file-based jobs can run against the archive."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from epiledger.sinks.text import write_deliveries, write_lines
from epiledger.sources.tables import DAILY_LINES, POPULATION_LINES
from epiledger.workspace import unique_folder_path


def restore_daily_files(spark: SparkSession, data_dir: str) -> str:
    """Write all archived report lines, unchanged, to a new folder and return its path.

    No report depends on line order or file boundaries, so no shuffle is needed.
    """
    folder = unique_folder_path(spark, "daily-files")
    write_lines(DAILY_LINES.read(spark, data_dir), F.col("line_text"), folder)
    return folder


def restore_deliveries(spark: SparkSession, data_dir: str) -> str:
    """Write each archived report file separately to a new folder and return the folder's path."""
    folder = unique_folder_path(spark, "deliveries")
    write_deliveries(DAILY_LINES.read(spark, data_dir), folder)
    return folder


def restore_population_file(spark: SparkSession, data_dir: str) -> str:
    """Write the archived population lines, in order, to a new folder and return its path."""
    folder = unique_folder_path(spark, "population-file")
    lines_df = POPULATION_LINES.read(spark, data_dir)
    write_lines(lines_df.orderBy("line_no"), F.col("line_text"), folder)
    return folder
