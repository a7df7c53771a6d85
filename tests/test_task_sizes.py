"""Test that larger inputs increase the number of tasks rather than the rows per task."""

import uuid
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiledger.analytics import dynamics, trends
from epiledger.models.backtest import backtest_forecast
from epiledger.models.smoothing import smoothed_case_trend
from epiledger.models.waves import epidemic_waves
from epiledger.operators.partitioning import ROWS_PER_TASK_SETTING
from epiledger.plans.requests import answer_requests
from epiledger.quality import anomalies, timeliness
from epiledger.sources.tables import RANGE_REQUESTS
from tests.helpers import assert_same_rows, day, make_register_df, settings

LOCATIONS, DAYS, ROWS_PER_TASK = 240, 50, 1000
SMALL_TASK_CONF = {
    ROWS_PER_TASK_SETTING: str(ROWS_PER_TASK),
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def reports(spark) -> DataFrame:
    """Return reports with ten cases and one death for every location and day."""
    report_date = F.date_add(F.lit(day(20)), (F.col("id") / LOCATIONS).cast("int"))
    return spark.range(LOCATIONS * DAYS, numPartitions=2).select(
        report_date.alias("report_date"),
        (F.col("id") % LOCATIONS).cast("string").alias("location"),
        F.lit(10).cast("bigint").alias("new_cases"),
        F.lit(1).cast("bigint").alias("new_deaths"),
        report_date.cast("timestamp_ntz").alias("received_at"),
    )


def get_max_window_task_rows(spark: SparkSession, job: Callable[[], DataFrame]) -> int:
    """Run the job and return the maximum shuffle records read by any task in a window stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, job_group)
    try:
        job().collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    to_dot = sc._jvm.org.apache.spark.ui.scope.RDDOperationGraph.makeDotFile
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_task_lists = [
        store.taskList(stage, 0, 1000)
        for stage in {stage for job_info in job_infos for stage in job_info.stageIds}
        if tracker.getStageInfo(stage)
        and "Window" in to_dot(store.operationGraphForStage(stage))
    ]
    return max(
        tasks.apply(index).taskMetrics().get().shuffleReadMetrics().recordsRead()
        for tasks in stage_task_lists
        for index in range(tasks.size())
    )


def assert_task_size_bounded(spark: SparkSession, job: Callable[..., DataFrame], *args):
    with settings(spark, SMALL_TASK_CONF):
        assert (
            0 < get_max_window_task_rows(spark, lambda: job(*args)) <= 2 * ROWS_PER_TASK
        )


def create_range_requests(spark: SparkSession) -> DataFrame:
    rows = [(i, "2020-02-01", "2020-02-03", str(i)) for i in range(LOCATIONS)]
    return spark.createDataFrame(rows, RANGE_REQUESTS.schema)


def test_answer_requests_task_size_is_bounded(spark, reports):
    assert_task_size_bounded(
        spark, answer_requests, create_range_requests(spark), reports
    )


def test_skewed_location_is_aggregated_before_joining_requests(
    spark, reports, tmp_path
):
    create_range_requests(spark).write.parquet(str(tmp_path / "requests"))
    requests = RANGE_REQUESTS.read_path(spark, str(tmp_path / "requests"))
    reports.withColumn("location", F.lit("7")).write.parquet(str(tmp_path / "reports"))
    skewed_df = spark.read.parquet(str(tmp_path / "reports"))
    # Simulate requested locations that look broadcastable at planning time but not at runtime.
    with settings(spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}):
        assert get_max_window_task_rows(
            spark, lambda: answer_requests(requests, skewed_df)
        ) <= (DAYS + LOCATIONS)
        result_df = answer_requests(requests, skewed_df).filter(
            F.col("report_rows") > 0
        )
        assert_same_rows(result_df, [(7, 3 * LOCATIONS, 3 * LOCATIONS)])


def test_epidemic_waves_task_size_is_bounded(spark, reports):
    assert_task_size_bounded(spark, epidemic_waves, reports)


@pytest.mark.parametrize(
    "job",
    [
        dynamics.doubling_time,
        dynamics.case_death_lag,
        trends.cumulative_series,
        trends.weekly_growth,
        anomalies.absorb_negative_corrections,
        timeliness.reporting_gaps,
        smoothed_case_trend,
    ],
)
def test_time_series_task_size_is_bounded(spark, reports, job):
    assert_task_size_bounded(spark, job, reports)


def test_episodes_task_size_is_bounded_without_broadcasting_populations(spark, reports):
    populations = make_register_df(
        spark, [(str(i), "North", 1e5) for i in range(LOCATIONS)]
    )
    assert_task_size_bounded(
        spark, dynamics.high_incidence_episodes, reports, populations
    )


def test_backtest_task_size_is_bounded(spark, reports, tmp_path):
    assert_task_size_bounded(
        spark, backtest_forecast, reports, str(tmp_path / "scores")
    )
