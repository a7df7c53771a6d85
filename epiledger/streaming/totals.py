"""Streaming aggregations for total cases, cases per million and weekly deaths."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiledger import workspace
from epiledger.filesystem import StoredPath
from epiledger.functions.dates import arrival_day, week_start
from epiledger.functions.measures import per_million, total_where
from epiledger.operators.filters import drop_nulls
from epiledger.operators.lines import parse_case_lines
from epiledger.operators.population import latest_populations
from epiledger.operators.skew import filter_by_keys
from epiledger.operators.totals import sum_by_location
from epiledger.sinks.folders import write_table
from epiledger.sinks.keyed_table import KeyedTable
from epiledger.sources.tables import DAILY_REPORTS
from epiledger.streaming.job import StreamingAggregateJob, StreamingJob

# A report is late if it arrives at least this many days after the Monday of its reporting week,
# which allows a one-week grace period after the week ends.
DEADLINE_DAYS = 14


class TotalCasesJob(StreamingAggregateJob):
    """Maintain the total-cases report, including World, from a stream of raw report lines."""

    schema = "location string, counted_lines bigint, total_cases bigint"
    key = ("location",)

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return (
            drop_nulls(parse_case_lines(stream_df), "new_cases")
            .groupBy("location")
            .agg(
                F.count("*").alias("counted_lines"),
                F.sum("new_cases").alias("total_cases"),
            )
        )


class CasesPerMillionJob(StreamingAggregateJob):
    """Maintain cases per million from a stream of typed reports.

    The population register is deduplicated once, and each batch looks up only its own locations.
    """

    schema = "location string, total_cases bigint, cases_per_million double"
    key = ("location",)

    def __init__(self, spark: SparkSession, folder: str, register_df: DataFrame):
        super().__init__(spark, folder)
        sorted_df = latest_populations(register_df).sortWithinPartitions("location")
        self.populations = workspace.store(sorted_df, "populations")

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return sum_by_location(stream_df, "new_cases", "total_cases")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = workspace.materialize(batch_df)
        populations_df = filter_by_keys(self.populations, updates_df.select("location"))
        rates_df = updates_df.join(populations_df, "location", "left").withColumn(
            "cases_per_million", per_million("total_cases")
        )
        self.table.commit(batch_id, rates_df, delete_if=F.col("population").isNull())


class WeeklyDeathsJob(StreamingJob):
    """Sum on-time and late deaths per location and week, and write late reports to a side output.

    Lateness is based on each report's arrival timestamp, so it is independent of processing time.
    A single pass over each batch aggregates the on-time reports and separates out the late ones.
    """

    _KEY = ("location", "week_start")
    _COUNTS = ("on_time_deaths", "late_deaths", "late_rows")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        counts_ddl = ", ".join(f"{name} bigint" for name in self._COUNTS)
        schema = f"location string, week_start date, {counts_ddl}"
        self.table = KeyedTable(spark, f"{folder}/table", schema, self._KEY)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        late_report = F.when(_is_late(), F.struct("*")).alias("late")
        grouped_df = workspace.materialize(
            drop_nulls(batch_df, "location", "report_date", "new_deaths")
            .select(
                "location", week_start().alias("week_start"), late_report, "new_deaths"
            )
            .groupBy(*self._KEY, "late")
            .agg(F.sum("new_deaths").alias("deaths"), F.count("*").alias("copies"))
        )
        is_late = F.isnotnull("late")
        late_folder = f"{self.folder}/late/batch={batch_id}"
        if not StoredPath(self.spark, late_folder).is_finished():
            copy_index = F.explode(F.sequence(F.lit(1), "copies"))
            write_table(
                grouped_df.filter(is_late).select("late", copy_index).select("late.*"),
                late_folder,
            )

        increments_df = grouped_df.groupBy(*self._KEY).agg(
            total_where(~is_late, "deaths"),
            total_where(is_late, "deaths"),
            total_where(is_late, "copies"),
        )
        combined_df = self.table.rows_for(
            grouped_df.select(*self._KEY), before=batch_id
        ).union(increments_df)
        sum_exprs = (F.sum(name).alias(name) for name in self._COUNTS)
        self.table.commit(batch_id, combined_df.groupBy(*self._KEY).agg(*sum_exprs))

    def read(self) -> DataFrame:
        return self.table.read()

    def late_reports(self) -> DataFrame:
        """Return the late reports from batches already committed to the totals table."""
        schema = f"{DAILY_REPORTS.schema}, batch bigint"
        late_df = self.spark.read.schema(schema).parquet(f"{self.folder}/late")
        return late_df.filter(F.col("batch") < self.table.next_version()).drop("batch")


def _is_late() -> Column:
    return F.datediff(arrival_day(), week_start()) >= DEADLINE_DAYS
