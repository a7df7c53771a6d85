"""Structured Streaming file sources for folders that continuously receive new files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from epiledger.sources.tables import Table

# Process a backlog in micro-batches of about this size to limit the work lost on a restart.
BATCH_BYTES = 256 * 1024**3


def stream_lines(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the lines of text files arriving in a folder as a `line_text` column."""
    return (
        _reader(spark, batch_bytes).text(folder).withColumnRenamed("value", "line_text")
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the rows of a Parquet table, including files appended later."""
    # The file stream source can only read a single-file table through a glob.
    glob = f"{data_dir}/{{{table.name}}}.parquet"
    return _reader(spark, batch_bytes).schema(table.schema).parquet(glob)


def _reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")
