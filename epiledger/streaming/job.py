"""Base classes for streaming jobs: table and checkpoint locations, and the query lifecycle."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from epiledger.sinks.keyed_table import KeyedTable


class StreamingJob(ABC):
    """A job that resumes from its checkpoint when restarted on the same folder.

    None of the jobs sets a watermark. Entire histories can arrive months late and must still be
    counted, so state is kept per location or location-day, never per report.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently by batch ID, so a replay is not counted twice."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the output table."""

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Return the stream whose new and updated rows are written; defaults to the input."""
        return stream_df

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query with an optional trigger such as `processingTime="1 minute"`.

        By default, micro-batches run back to back.
        """
        writer = (
            self.aggregate(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )
        writer = writer.trigger(**trigger or {"processingTime": "0 seconds"})
        return writer.start(checkpointLocation=f"{self.folder}/checkpoints/table")

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data received since the last run, stop, and return the output table."""
        query = self.start(stream_df, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()


class StreamingAggregateJob(StreamingJob):
    """A job that upserts the updated groups of a streaming aggregation into a keyed table."""

    schema: str
    key: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/table", self.schema, self.key)

    @abstractmethod
    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Return the running aggregation over the input stream."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.commit(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.table.read()
