"""Test sketch-based estimates against exact results."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from epiledger.analytics import queries, sketches
from epiledger.study import DateRange
from tests.helpers import assert_same_rows, day, run_sql


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_location_estimates_are_within_tolerance(spark, data_dir):
    daily_locations = run_sql(
        data_dir,
        """SELECT report_date, list(location) FROM daily_reports
        WHERE report_date IS NOT NULL AND new_cases > 0
            AND location NOT IN ('World', 'International')
        GROUP BY report_date ORDER BY report_date""",
    ).fetchall()
    expected = defaultdict(list)
    for report_date, locations in daily_locations:
        expected["day", report_date] += locations
        expected[
            "week", report_date - timedelta(days=report_date.weekday())
        ] += locations
        expected["month", report_date.replace(day=1)] += locations
        expected["all", daily_locations[0][0]] += locations

    result = queries.approx_active_locations(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(expected)
    for period, start, row_count, estimate in result:
        assert row_count == len(expected[period, start])
        assert estimate == pytest.approx(len(set(expected[period, start])), rel=0.03)


def test_stored_sketches_support_date_range_queries(spark, tmp_path):
    reports = spark.range(300_000).select(
        F.date_add(F.lit(day(0)), (F.col("id") / 30_000).cast("int")).alias(
            "report_date"
        ),
        (F.col("id") % 70_000).cast("string").alias("location"),
        F.lit(1).alias("new_cases"),
    )
    sketches.store_activity_summaries(reports, str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path))
    row_count, estimate = sketches.active_locations_in_range(
        stored_df, DateRange(day(2), day(5))
    ).first()
    assert row_count == 120_000 and estimate == pytest.approx(70_000, rel=0.03)
    assert all(
        len(row.sketch) < 2**sketches.SKETCH_BITS + 100 for row in stored_df.collect()
    )


def test_rate_quantile_rank_error_is_within_one_percent(spark, data_dir):
    weekly_rows = run_sql(
        data_dir,
        """SELECT date_trunc('week', report_date)::DATE, list(cases / population * 1e6)
        FROM (SELECT location, report_date, sum(new_cases) AS cases FROM daily_reports GROUP BY ALL)
        JOIN (
            SELECT location, arg_max(population, row_no) AS population FROM populations GROUP BY ALL
        ) USING (location)
        WHERE report_date IS NOT NULL AND cases IS NOT NULL AND population > 0
        GROUP BY 1""",
    ).fetchall()
    rates = {week: np.array(values) for week, values in weekly_rows}

    result = queries.approx_rate_quantiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in result],
        [
            (week, percentile, len(rates[week]))
            for week in rates
            for percentile in (50, 90, 99)
        ],
    )
    for week, percentile, _, estimate in result:
        assert np.mean(rates[week] <= estimate) >= (percentile - 1) / 100
        assert np.mean(rates[week] < estimate) <= (percentile + 1) / 100


def test_heavy_reporters_match_exact_counts(spark, data_dir):
    expected = run_sql(
        data_dir,
        """SELECT location, count(*) AS own, sum(count(*)) OVER () AS total
        FROM daily_reports WHERE location IS NOT NULL
        GROUP BY location QUALIFY own * 200 >= total""",
    )
    assert_same_rows(
        queries.approx_heavy_reporters(spark, data_dir), expected.fetchall()
    )


def test_detects_heavy_reporter_at_threshold_in_high_cardinality_data(spark):
    name = F.when(F.col("id") % 200 == 0, "thinly spread").otherwise(
        F.col("id").cast("string")
    )
    reports = spark.range(200_000).select(name.alias("location"))
    assert_same_rows(
        sketches.heavy_reporters(reports), [("thinly spread", 1_000, 200_000)]
    )
