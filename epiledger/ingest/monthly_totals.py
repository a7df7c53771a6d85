"""Incrementally update per-location totals for the study window, one arrival month at a time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiledger.filesystem import StoredPath
from epiledger.functions.dates import arrival_day, month_start, received_before
from epiledger.operators.filters import filter_by_date_range, drop_nulls
from epiledger.operators.totals import case_and_death_totals
from epiledger.sinks.folders import UnsafeOutputError, overwrite_table, write_table
from epiledger.sources.tables import read_subfolders
from epiledger.study import STUDY_WINDOW, DateRange
from epiledger.workspace import unique_folder_path

_PARTITION = "batch_month="
_TOTALS = ("total_cases", "total_deaths")


class MonthlyTotals:
    """A table of cumulative totals per location, with one snapshot partition per batch.

    A batch contains the rows received in one calendar month. The latest stored month is
    provisional, as more rows may arrive. Once a row arrives in a later month, the earlier month is
    finalised and never reprocessed.
    """

    _SCHEMA = (
        "location string, total_cases bigint, total_deaths bigint, batch_rows bigint, "
        "first_arrival timestamp_ntz, batch_month date"
    )

    def __init__(
        self, spark: SparkSession, table_path: str, window: DateRange = STUDY_WINDOW
    ):
        self._spark = spark
        self._folder = table_path
        self._window = window

    def catch_up(self, reports: DataFrame) -> None:
        """Recompute the provisional month if it has new rows, then append later months in order.

        `reports` must contain all of the provisional month or none of it. Partial input is rejected.
        """
        stored_months = self.finished_months()
        if stored_months:
            reports = reports.filter(~received_before(stored_months[-1]))
        batches = overwrite_table(
            drop_nulls(filter_by_date_range(reports, self._window), "location")
            .groupBy("location", month_start(arrival_day()).alias("batch_month"))
            .agg(
                *case_and_death_totals("total_"),
                F.count("*").alias("batch_rows"),
                F.min("received_at").alias("first_arrival"),
            ),
            unique_folder_path(self._spark, "batches"),
            partition_by=["batch_month"],
        )
        for (month,) in sorted(batches.select("batch_month").distinct().collect()):
            previous_totals = self._scan(
                [stored for stored in stored_months if stored < month][-1:]
            )
            totals = _add_batch_totals(
                previous_totals, batches.filter(F.col("batch_month") == month)
            )
            if month not in stored_months or self._has_grown(month, totals):
                write_table(totals, f"{self._folder}/{_PARTITION}{month}")
            stored_months.append(month)

    def finished_months(self) -> list[date]:
        """Return the months with fully written partitions, in chronological order."""
        partition_names = StoredPath(self._spark, self._folder).finished_subfolders()
        return [
            date.fromisoformat(name.removeprefix(_PARTITION))
            for name in partition_names
        ]

    def read(self) -> DataFrame:
        """Return the cumulative totals as of each stored batch."""
        return self._scan(self.finished_months()).select(
            "batch_month", "location", *_TOTALS
        )

    def _has_grown(self, month: date, totals: DataFrame) -> bool:
        state = F.struct(*_TOTALS, "batch_rows", "first_arrival")
        old, new = F.col("old"), F.col("new")
        is_extended = old["batch_rows"].isNull() & new.isNotNull() | (
            (new["batch_rows"] > old["batch_rows"])
            & (new["first_arrival"] <= old["first_arrival"])
        )
        changed_count, extended_count = (
            self._scan([month])
            .select("location", state.alias("old"))
            .join(totals.select("location", state.alias("new")), "location", "full")
            .filter(~old.eqNullSafe(new))
            .agg(F.count("*"), F.count_if(is_extended))
            .first()
        )
        if extended_count < changed_count:
            raise UnsafeOutputError(
                f"the reports lack rows of {month:%Y-%m} that are already counted"
            )
        return changed_count > 0

    def _scan(self, months: list[date]) -> DataFrame:
        partition_names = [f"{_PARTITION}{month}" for month in months]
        return read_subfolders(self._spark, self._folder, partition_names, self._SCHEMA)


def update_monthly_totals(reports: DataFrame, table_path: str) -> DataFrame:
    """Incrementally update the table at `table_path` from the reports and return its rows."""
    totals = MonthlyTotals(reports.sparkSession, table_path)
    totals.catch_up(reports)
    return totals.read()


def _add_batch_totals(previous_totals: DataFrame, batch: DataFrame) -> DataFrame:
    return (
        batch.unionByName(
            previous_totals.select("location", *_TOTALS), allowMissingColumns=True
        )
        .groupBy("location")
        .agg(
            *(F.sum(name).alias(name) for name in (*_TOTALS, "batch_rows")),
            F.min("first_arrival").alias("first_arrival"),
        )
    )
