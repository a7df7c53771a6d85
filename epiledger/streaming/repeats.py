"""Streaming deduplication: drop duplicate reports and keep only the latest revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiledger.filesystem import StoredPath, count_consecutive
from epiledger.functions.dates import arrival_day, week_start
from epiledger.ingest.revisions import latest_revisions
from epiledger.operators.skew import lookup_join
from epiledger.operators.totals import DAY_KEY
from epiledger.sinks.folders import write_table
from epiledger.sources.tables import DAILY_REPORTS, read_subfolders
from epiledger.streaming.job import StreamingAggregateJob, StreamingJob

_BATCH_PREFIX = "batch="


class DeduplicateReportsJob(StreamingJob):
    """Deduplicate a report stream into an append-only table, however late duplicates arrive.

    Batches are deduplicated against the table itself, since the state store would have to retain
    every report indefinitely. A duplicate has the same arrival timestamp as the original, so a
    batch is compared only with stored rows in its timestamp range, and only those with a matching
    hash are shuffled.

    Each batch is written to an immutable folder. Tiered compaction merges every `fan_in` folders
    spanning the same number of batches into the last of them. The number of tiers is logarithmic
    in the batch count. A read scans fewer than `fan_in` folders per tier, and a row is rewritten
    once per tier.
    """

    fan_in = 8

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._is_stored(batch_id):
            return
        live_ids = self._live_batches(batch_id)
        new_df = batch_df.distinct()
        if live_ids:
            candidates_df = _find_duplicate_candidates(self._scan(live_ids), batch_df)
            join_condition = [
                new_df[name].eqNullSafe(candidates_df[name]) for name in new_df.columns
            ]
            new_df = new_df.join(candidates_df, join_condition, "left_anti")
        to_compact_df = self._scan(
            sorted(set(live_ids) - set(self._live_batches(batch_id + 1)))
        )
        output_df = (
            new_df.union(to_compact_df.select(new_df.columns))
            .withColumn("arrival_week", week_start(arrival_day()))
            .hint("rebalance", "arrival_week")
            .sortWithinPartitions("arrival_week", "received_at")
        )
        write_table(
            output_df,
            f"{self.folder}/table/{_BATCH_PREFIX}{batch_id}",
            partition_by=["arrival_week"],
        )

    def read(self) -> DataFrame:
        live_ids = self._live_batches(count_consecutive(self._is_stored))
        return self._scan(live_ids).drop("batch", "arrival_week")

    def _is_stored(self, batch_id: int) -> bool:
        return StoredPath(
            self.spark, f"{self.folder}/table/{_BATCH_PREFIX}{batch_id}"
        ).is_finished()

    def _live_batches(self, num_batches: int) -> list[int]:
        """Return the IDs of the folders holding the first `num_batches` batches once compacted."""
        live_ids, span = [], 1
        while num_batches:
            while num_batches % (span * self.fan_in) == 0:
                span *= self.fan_in
            live_ids.append(num_batches - 1)
            num_batches -= span
        return live_ids

    def _scan(self, batch_ids: list[int]) -> DataFrame:
        return read_subfolders(
            self.spark,
            f"{self.folder}/table",
            [f"{_BATCH_PREFIX}{batch_id}" for batch_id in batch_ids],
            f"{DAILY_REPORTS.schema}, batch bigint, arrival_week date",
        )


class LatestRevisionsJob(StreamingAggregateJob):
    """Maintain the latest revised figures per location-day, regardless of arrival order.

    A withdrawal deletes the stored row but remains in the state store as a tombstone, so an older
    revision arriving later cannot reinsert the row.
    """

    schema = "location string, report_date date, revision_id bigint, new_cases bigint, new_deaths bigint"
    key = DAY_KEY

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return latest_revisions(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.commit(batch_id, batch_df, delete_if=F.col("withdrawn"))


def _find_duplicate_candidates(
    existing_df: DataFrame, batch_df: DataFrame
) -> DataFrame:
    # Collect the bounds as strings to avoid time zone conversion.
    bounds = batch_df.agg(
        *(agg_fn("received_at").cast("string") for agg_fn in (F.min, F.max))
    ).first()
    min_ts, max_ts = (F.lit(bound).cast("timestamp_ntz") for bound in bounds)
    week_bounds = (week_start(bound.cast("date")) for bound in (min_ts, max_ts))
    in_range = F.col("arrival_week").between(*week_bounds) & F.col(
        "received_at"
    ).between(min_ts, max_ts)
    row_hash = F.xxhash64(*batch_df.columns).alias("hash")
    in_range_df = existing_df.filter(in_range).select(*batch_df.columns, row_hash)
    return lookup_join(
        in_range_df, batch_df.select(row_hash).distinct(), ["hash"], "left_semi"
    )
