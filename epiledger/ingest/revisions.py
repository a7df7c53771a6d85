"""Upsert revisions into the stored daily counts per location and build their version history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiledger.filesystem import StoredPath
from epiledger.functions.measures import total
from epiledger.operators.filters import filter_by_date_range, drop_nulls
from epiledger.operators.ordering import ordered_scan
from epiledger.operators.totals import DAY_KEY, daily_totals
from epiledger.sinks.keyed_table import KeyedTable
from epiledger.study import STUDY_WINDOW, DateRange

# Sort key that orders revisions from oldest to newest.
REVISION_ORDER = ["revised_at", "revision_id"]
_RESTATED_COLUMNS = ["new_cases", "new_deaths", "withdrawn"]


class RevisedFigures:
    """A stored table of daily counts per location, updated by upserting revisions.

    Each row records its last applied revision, and withdrawn days are kept as tombstones. This
    makes merges idempotent and order-independent.
    """

    _REVISION = "struct<revised_at: timestamp_ntz, revision_id: bigint>"
    _SCHEMA = (
        "location string, report_date date, cases bigint, deaths bigint, reported boolean, "
        f"withdrawn boolean, revision {_REVISION}"
    )

    def __init__(self, spark: SparkSession, table_path: str):
        self._table = KeyedTable(spark, table_path, self._SCHEMA, DAY_KEY)
        self._stamps = StoredPath(spark, table_path) / "_bases"

    def store_base(self, reports: DataFrame) -> None:
        """Sync the table's base counts with `reports`, preserving revised values.

        A marker file records the reports' checksum, so unchanged input costs only one scan.
        """
        row_hash = F.xxhash64(
            *DAY_KEY, F.zeroifnull("new_cases"), F.zeroifnull("new_deaths")
        )
        (checksum,) = reports.agg(F.sum(row_hash.cast("decimal(20, 0)"))).first()
        if any(marker.endswith(f"={checksum}") for marker in self._stamps.names()[-1:]):
            return
        version = self._table.next_version()
        # Invalidate the previous checksum marker first, in case this run is interrupted.
        (self._stamps / f"{version:010d}").touch()
        reported = daily_totals(reports).select(
            *DAY_KEY, F.struct("cases", "deaths").alias("now")
        )
        incoming = F.col("now")
        stored = F.struct("cases", "deaths")
        is_revised = F.isnotnull("revision")
        flag_changed = F.col("reported") != incoming.isNotNull()
        changes = (
            reported.join(self._table.read(), DAY_KEY, "full")
            .filter(
                F.when(is_revised, flag_changed).otherwise(~incoming.eqNullSafe(stored))
            )
            .withColumn("figures", F.when(is_revised, stored).otherwise(incoming))
            .select(
                *DAY_KEY,
                "figures.*",
                incoming.isNotNull().alias("reported"),
                F.coalesce("withdrawn", F.lit(False)).alias("withdrawn"),
                "revision",
            )
        )
        self._table.commit(version, changes, delete_if=~F.col("reported") & ~is_revised)
        (self._stamps / f"{version:010d}={checksum}").touch()

    def merge(self, revisions: DataFrame) -> None:
        """Atomically upsert each location-day's latest revision if it is newer than the stored one."""
        version = self._table.next_version()
        if version == 0:
            raise ValueError("store the base before merging revisions")
        revised_keys = drop_nulls(revisions, *DAY_KEY).select(DAY_KEY)
        stored = self._table.rows_for(revised_keys).select(
            *DAY_KEY, "reported", "revision"
        )
        incoming_revision = F.struct(*REVISION_ORDER)
        changes = (
            latest_revisions(revisions)
            .join(stored, DAY_KEY, "left")
            .filter(
                F.col("revision").isNull() | (incoming_revision > F.col("revision"))
            )
            .select(
                *DAY_KEY,
                F.col("new_cases").alias("cases"),
                F.col("new_deaths").alias("deaths"),
                F.coalesce("reported", F.lit(False)).alias("reported"),
                "withdrawn",
                incoming_revision.alias("revision"),
            )
        )
        self._table.commit(version, changes)

    def read(self) -> DataFrame:
        """Return daily counts excluding withdrawn days; `origin` is reported, updated or inserted."""
        origin = (
            F.when(F.col("revision").isNull(), "reported")
            .when(F.col("reported"), "updated")
            .otherwise("inserted")
        )
        active_rows = self._table.read().filter(~F.col("withdrawn"))
        return active_rows.select(*DAY_KEY, "cases", "deaths", origin.alias("origin"))


def merge_revisions(
    reports: DataFrame, revisions: DataFrame, table_path: str
) -> DataFrame:
    """Store the reported counts, upsert the revisions and return the table's rows."""
    table = RevisedFigures(reports.sparkSession, table_path)
    table.store_base(reports)
    table.merge(revisions)
    return table.read()


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision per location-day, including withdrawals. Supports streaming."""
    return (
        drop_nulls(revisions, *DAY_KEY)
        .groupBy(DAY_KEY)
        .agg(F.max(F.struct(*REVISION_ORDER, *_RESTATED_COLUMNS)).alias("latest"))
        .select(*DAY_KEY, "latest.*")
    )


def revised_totals(
    reports: DataFrame, revisions: DataFrame, window: DateRange = STUDY_WINDOW
) -> DataFrame:
    """Return each location's case and death totals in the window, before and after revisions.

    Withdrawn days and counts revised to null contribute 0 to the revised totals.
    """
    daily_counts = daily_totals(filter_by_date_range(reports, window)).join(
        latest_revisions(filter_by_date_range(revisions, window)), DAY_KEY, "full"
    )

    def resolve_count(measure: str) -> Column:
        withdrawn = F.col("withdrawn")
        return F.when(withdrawn.isNull(), F.col(measure)).when(
            ~withdrawn, F.col(f"new_{measure}")
        )

    return daily_counts.groupBy("location").agg(
        F.count("revision_id").alias("revised_days"),
        *(
            total(measure).alias(f"reported_{measure}")
            for measure in ("cases", "deaths")
        ),
        *(
            total(resolve_count(measure)).alias(f"revised_{measure}")
            for measure in ("cases", "deaths")
        ),
    )


def revision_history(revisions: DataFrame) -> DataFrame:
    """Return each distinct revision with its `version` and validity interval (SCD Type 2).

    `valid_to` is exclusive, and null for the latest version. A single location-day can have any
    number of revisions, so versions are numbered by a distributed scan rather than in one task.
    """
    versions = ordered_scan(
        drop_nulls(revisions, *DAY_KEY).distinct(),
        group_by=DAY_KEY,
        order_by=REVISION_ORDER,
        running_sums={"version": F.lit(1)},
        next_values={"valid_to": F.col("revised_at")},
    )
    valid_from = F.col("revised_at").alias("valid_from")
    return versions.select(
        "revision_id", *DAY_KEY, "version", *_RESTATED_COLUMNS, valid_from, "valid_to"
    )
