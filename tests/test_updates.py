"""Test that small updates to large tables are incremental and that interrupted updates are safe."""

import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from epiledger.filesystem import StoredPath, count_consecutive
from epiledger.ingest.revisions import RevisedFigures
from epiledger.sinks.keyed_table import KeyedTable
from epiledger.sources.tables import POPULATIONS, REPORT_REVISIONS
from epiledger.streaming.milestones import CaseMilestonesJob
from epiledger.streaming.repeats import DeduplicateReportsJob
from epiledger.streaming.totals import CasesPerMillionJob
from tests.helpers import assert_same_rows, day, make_report, make_reports_df, settings

STORED_ROWS = 20_000


@pytest.fixture
def history(spark):
    """Return one report for each of STORED_ROWS locations, all with the same arrival timestamp."""
    location_col = F.explode(
        F.sequence(F.lit(1), F.lit(STORED_ROWS)).cast("array<string>")
    )
    return make_reports_df(spark, [make_report(1, "", 70)]).withColumn(
        "location", location_col
    )


@pytest.fixture
def shuffled_rows(spark, request):
    """Return a function that counts an action's shuffled rows with auto-broadcast disabled."""
    sc = spark.sparkContext
    job_group = request.node.name

    def count_shuffled_rows(action, *args) -> int:
        sc.setJobGroup(job_group, job_group)
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            action(*args)
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        status_store = sc._jsc.sc().statusStore()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = {
            stage
            for job in jobs
            for stage in job.stageIds
            if tracker.getStageInfo(stage)
        }
        return sum(
            status_store.lastStageAttempt(stage).shuffleWriteRecords()
            for stage in stages
        )

    return count_shuffled_rows


def test_milestone_update_shuffles_few_rows(spark, history, shuffled_rows, tmp_path):
    job = CaseMilestonesJob(spark, str(tmp_path))
    job.store(history, 0)
    assert (
        0
        < shuffled_rows(job.store, make_reports_df(spark, [make_report(2, "7", 40)]), 1)
        < 50
    )
    assert_same_rows(job.read(), [("7", 100, day(2), 110)])


def test_revision_merge_shuffles_few_rows(spark, history, shuffled_rows, tmp_path):
    figures = RevisedFigures(spark, str(tmp_path))
    figures.store_base(history)
    revision = (1, day(1), "7", 5, 1, False, make_report(3, "", 0)[-1])
    revisions_df = spark.createDataFrame([revision], REPORT_REVISIONS.schema)
    assert 0 < shuffled_rows(figures.merge, revisions_df) < 50
    assert_same_rows(
        figures.read().filter("cases != 70"), [("7", day(1), 5, 1, "updated")]
    )


def test_deduplication_shuffles_few_rows(spark, history, shuffled_rows, tmp_path):
    job = DeduplicateReportsJob(spark, str(tmp_path))
    job.store(history, 0)
    batch_df = make_reports_df(
        spark, [make_report(1, "7", 70), make_report(1, None, 70)]
    )
    assert 0 < shuffled_rows(job.store, batch_df, 1) < 50
    assert job.read().count() == STORED_ROWS + 1


def test_population_join_shuffles_few_rows(spark, history, shuffled_rows, tmp_path):
    template_df = spark.createDataFrame(
        [(1, "", "", "North", 2020, 2e6)], POPULATIONS.schema
    )
    populations_df = template_df.drop("location").join(history.select("location"))
    job = CasesPerMillionJob(spark, str(tmp_path), populations_df)
    totals_df = spark.createDataFrame([("7", 8)], "location string, total_cases bigint")
    assert 0 < shuffled_rows(job.store, totals_df, 0) < 50
    assert_same_rows(job.read(), [("7", 8, 4.0)])


def test_small_key_lookup_uses_predicate_pushdown(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.commit(0, spark.range(1000))
    matched_df = table.rows_for(spark.range(3, 5))
    assert re.search(
        r"PushedFilters: \[In\(id", matched_df._jdf.queryExecution().toString()
    )
    assert_same_rows(matched_df, [(3,), (4,)])


def test_deduplicated_reports_are_read_from_compacted_batches(spark, tmp_path):
    job = DeduplicateReportsJob(spark, str(tmp_path))
    assert len(job._live_batches(8**7 - 1)) == 49
    job.fan_in = 2
    for batch_id in range(5):
        job.store(
            make_reports_df(spark, [make_report(9 * n, "a", 1) for n in (0, batch_id)]),
            batch_id,
        )
    assert_same_rows(job.read(), [make_report(9 * n, "a", 1) for n in range(5)])
    batch_dirs = {Path(file).parents[1].name for file in job.read().inputFiles()}
    assert batch_dirs == {"batch=3", "batch=4"}


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 8, 9, 1_000_000])
def test_count_consecutive_uses_logarithmic_number_of_probes(count):
    probes = []
    assert (
        count_consecutive(lambda version: probes.append(version) or version < count)
        == count
    )
    assert len(probes) <= 2 * count.bit_length() + 1


def test_failed_commit_replay_leaves_table_intact(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.commit(0, spark.range(3))
    failing_df = spark.range(3).filter(
        F.raise_error(F.lit("stopped on purpose")).isNull()
    )
    with pytest.raises(PySparkException, match="stopped on purpose"):
        table.commit(0, failing_df)
    assert table.read().count() == 3


def test_replayed_deduplication_batch_is_not_rewritten(spark, tmp_path):
    job = DeduplicateReportsJob(spark, str(tmp_path))
    batch_df = make_reports_df(spark, [make_report(1, "a", 1)])
    job.store(batch_df, 0)
    files_before_replay = set(tmp_path.rglob("part-*"))
    job.store(batch_df, 0)
    assert set(tmp_path.rglob("part-*")) == files_before_replay
    assert StoredPath(spark, f"{tmp_path}/table/batch=0").is_finished()
