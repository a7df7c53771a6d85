"""Test the physical plan properties that let jobs scale to very large inputs."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from epiledger.catalog import named_queries
from epiledger.operators.skew import lookup_join
from epiledger.plans import line_reports
from epiledger.sources.tables import DAILY_LINES

QUERIES = named_queries()
# Allowlists of queries that may run Python UDFs or broadcast data of bounded size.
QUERIES_WITH_PYTHON_UDFS = {
    "approx_similar_curves",
    "epidemic_waves",
    "infection_back_projection",
    "location_alias_groups",
    "logistic_curve_fit",
    "smoothed_case_trend",
}
QUERIES_WITH_BOUNDED_BROADCASTS = {
    # Per-partition offsets for range-partitioned data.
    "approx_similar_curves",
    "case_concentration",
    "revision_history",
    "scan_populations_csv",
    "sorted_series_export",
    "weekly_location_ranks",
    # The hot keys of a salted join.
    "consolidate_report_files",
    "deaths_for_requests",
    "join_daily_population",
    "merge_revisions",
    "overlapping_files",
    "recovered_cases_per_million",
    "stream_cases_per_million",
    "strict_cases_per_million",
    "strict_file_load",
    "total_cases_without_resends",
    "unmatched_name_suggestions",
    # One model per cutoff.
    "forecast_backtest",
    # The sampled names.
    "spot_check_sample",
}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture
def stored_plans(spark, monkeypatch) -> list[str]:
    """Capture the plan of every DataFrame that is checkpointed or written."""
    plans, df_class = [], type(spark.range(0))

    def capture_plan(method):
        def wrapper(df):
            plans.append(get_query_plan(df))
            return method(df)

        return wrapper

    monkeypatch.setattr(df_class, "checkpoint", capture_plan(df_class.checkpoint))
    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    return plans


@pytest.mark.parametrize("name", QUERIES)
def test_plans_use_only_scalable_operators(
    spark, small_dir, as_if_huge, stored_plans, name
):
    plans = "\n".join([get_query_plan(QUERIES[name](spark, small_dir)), *stored_plans])
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plans
    )
    assert name in QUERIES_WITH_PYTHON_UDFS or not re.search(
        "EvalPython|InArrow|InPandas", plans
    )
    assert name in QUERIES_WITH_BOUNDED_BROADCASTS or "BroadcastExchange" not in plans


def test_date_filters_are_pushed_down_and_columns_are_pruned(spark, small_dir):
    plan = get_query_plan(QUERIES["fatality_rates"](spark, small_dir))
    assert "GreaterThanOrEqual(report_date,2020-01-01)" in plan
    assert "LessThanOrEqual(report_date,2020-04-08)" in plan
    assert "received_at" not in plan and "continent" not in plan


def test_received_at_cutoff_is_pushed_down(spark, small_dir):
    plan = get_query_plan(QUERIES["late_report_nowcast"](spark, small_dir))
    assert "LessThan(received_at,2020-04-09T00:00)" in plan


def test_total_cases_parses_once_and_shuffles_only_partial_sums(spark, small_dir):
    plan = get_query_plan(
        line_reports.total_cases(DAILY_LINES.read(spark, small_dir), False)
    )
    assert not re.search(r"Condition : .*(split|RLIKE)", plan)
    assert "partial_sum" in plan and len(re.findall(r"\) Exchange", plan)) == 1


def test_top_n_applies_partial_limit_before_shuffle(spark, small_dir):
    plan = get_query_plan(QUERIES["top_locations_by_rate"](spark, small_dir))
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize(
    "name",
    [
        "case_death_lag",
        "case_peaks",
        "doubling_time",
        "epidemic_waves",
        "smoothed_case_trend",
    ],
)
def test_series_queries_shuffle_once_to_aggregate_and_once_to_sort(
    spark, small_dir, name
):
    assert (
        len(re.findall(r"\) Exchange", get_query_plan(QUERIES[name](spark, small_dir))))
        == 2
    )


def test_lookup_join_broadcasts_small_lookup_to_avoid_shuffle(spark):
    plan = get_query_plan(lookup_join(spark.range(10**12), spark.range(10), ["id"]))
    assert "BroadcastHashJoin" in plan and not re.search(r"\) Exchange", plan)
