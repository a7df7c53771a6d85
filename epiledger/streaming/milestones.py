"""Track the dates on which locations reached case milestones, accounting for late reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiledger.operators.series import with_running_cases
from epiledger.operators.totals import DAY_KEY, daily_cases
from epiledger.sinks.keyed_table import KeyedTable
from epiledger.streaming.job import StreamingJob
from epiledger.workspace import materialize

MILESTONES = (100, 1_000, 10_000, 100_000)


class CaseMilestonesJob(StreamingJob):
    """Maintain case milestones from a stream of typed reports.

    A late report or a correction can move or invalidate a milestone, so each location in a batch
    has its milestones recomputed from its full history. A stateful aggregation would emit only
    the updated days, so daily cases are stored in a separate table instead.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.days = KeyedTable(
            spark,
            f"{folder}/days",
            "location string, report_date date, cases bigint",
            DAY_KEY,
        )
        self.table = KeyedTable(
            spark,
            f"{folder}/table",
            "location string, milestone bigint, reached_on date, total_cases bigint",
            key=["location", "milestone"],
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        increments_df = materialize(daily_cases(batch_df))
        existing_df = self.days.rows_for(
            increments_df.select("location"), before=batch_id
        )
        merged_df = materialize(
            increments_df.withColumn("changed", F.lit(True))
            .unionByName(existing_df, allowMissingColumns=True)
            .groupBy(DAY_KEY)
            .agg(F.sum("cases").alias("cases"), F.bool_or("changed").alias("changed"))
        )
        self.days.commit(batch_id, merged_df.filter("changed"))
        self.table.commit(
            batch_id, milestone_days(merged_df), delete_if=F.col("reached_on").isNull()
        )

    def read(self) -> DataFrame:
        return self.table.read()


def milestone_days(
    daily_df: DataFrame, milestones: Sequence[int] = MILESTONES
) -> DataFrame:
    """Return the first date each location's running total reached each milestone, or null."""
    reached_date = F.when(
        F.col("total_cases") >= F.col("milestone"), F.col("report_date")
    )
    return (
        with_running_cases(daily_df)
        .withColumn(
            "milestone", F.explode(F.lit(list(milestones)).cast("array<bigint>"))
        )
        .groupBy("location", "milestone")
        .agg(
            F.min(reached_date).alias("reached_on"),
            F.min_by("total_cases", reached_date).alias("total_cases"),
        )
    )
