"""Test that streaming output is independent of arrival order, batch boundaries and restarts."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from epiledger.sources.feeds import stream_lines, stream_table
from epiledger.sources.tables import (
    DAILY_LINES,
    DAILY_REPORTS,
    POPULATIONS,
    REPORT_REVISIONS,
)
from epiledger.streaming.milestones import CaseMilestonesJob
from epiledger.streaming.repeats import DeduplicateReportsJob, LatestRevisionsJob
from tests.awkward_tables import write_parquet
from tests.helpers import assert_same_rows, day, make_report


class LandingZone:
    """An input directory read as a streaming source with one file per micro-batch."""

    def __init__(self, spark, folder: Path, table):
        self.spark = spark
        self.folder = str(folder)
        self.table = table
        self.files = Path(table.path(self.folder))
        self.files.mkdir(parents=True)

    def deliver(self, rows) -> None:
        path = self.files / f"delivery-{len(list(self.files.iterdir()))}"
        if self.table is DAILY_LINES:
            path.write_text(
                "".join(f"{row.line_text}\n" for row in rows), encoding="utf-8"
            )
        else:
            write_parquet(path, self.table, rows)

    def feed(self):
        if self.table is DAILY_LINES:
            return stream_lines(self.spark, str(self.files), batch_bytes=1)
        return stream_table(self.spark, self.folder, self.table, batch_bytes=1)


def test_late_rows_update_milestone_and_corrections_remove_it(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, DAILY_REPORTS)
    job = CaseMilestonesJob(spark, f"{tmp_path}/job")
    for batch, expected in [
        ([make_report(5, "a", 60), make_report(9, "a", 50)], [("a", 100, day(9), 110)]),
        ([make_report(2, "a", 40, delay=30)], [("a", 100, day(5), 100)]),
        ([make_report(20, "a", -150)], [("a", 100, day(5), 100)]),
        ([make_report(5, "a", -60, delay=40)], []),
    ]:
        landing.deliver(batch)
        assert_same_rows(job.catch_up(landing.feed()), expected)


def test_only_newer_revision_restores_withdrawn_report(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, REPORT_REVISIONS)
    job = LatestRevisionsJob(spark, f"{tmp_path}/job")
    issued_at = make_report(9, "a", 0)[-1]
    steps = [(2, False, [2]), (3, True, []), (1, False, []), (4, False, [4])]
    for revision_id, withdrawn, expected_ids in steps:
        landing.deliver([(revision_id, day(1), "a", 5, None, withdrawn, issued_at)])
        assert [
            row.revision_id for row in job.catch_up(landing.feed()).collect()
        ] == expected_ids


def test_processes_file_with_old_modification_time(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, DAILY_REPORTS)
    job = DeduplicateReportsJob(spark, f"{tmp_path}/job")
    landing.deliver([make_report(1, "a", 1)])
    job.catch_up(landing.feed())
    landing.deliver([make_report(2, "a", 1)])
    os.utime(landing.files / "delivery-1", (1_600_000_000, 1_600_000_000))
    assert job.catch_up(landing.feed()).count() == 2


def test_running_job_processes_new_files(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, DAILY_REPORTS)
    job = DeduplicateReportsJob(spark, f"{tmp_path}/job")
    query = job.start(landing.feed(), processingTime="0 seconds")
    try:
        for index, batch in enumerate(
            [[make_report(1, "a", 1)], [make_report(1, "a", 1)]]
        ):
            write_parquet(tmp_path / "arriving", DAILY_REPORTS, batch)
            (tmp_path / "arriving").rename(landing.files / f"delivery-{index}")
            query.processAllAvailable()
            assert_same_rows(job.read(), [make_report(1, "a", 1)])
    finally:
        query.stop()
