"""Segment case time series into epidemic waves.

Reports are first resampled to daily frequency so that results do not depend on a location's
reporting cadence. The series is smoothed with a centred 7-day rolling median, which removes backlog
spikes and corrections, and then a centred 7-day rolling mean. A wave starts at a trough followed by
a significant rise in this level. The next wave can start only after a significant decline.
"""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiledger.functions.dates import delay_days
from epiledger.functions.measures import median_of
from epiledger.operators.filters import drop_nulls
from epiledger.operators.partitioning import repartition_by_location
from epiledger.operators.recursion import SeriesBatch, map_series
from epiledger.operators.series import date_ordered_window, day_range_window

# A significant change must reach both this ratio of levels and this difference of their square
# roots. The latter exceeds three standard deviations of Poisson noise, so low counts do not
# produce spurious waves.
MIN_CHANGE_RATIO = 2.0
MIN_SQRT_CHANGE = 1.0
# A wave lasts from the first to the last day on which the level is at least this share of its peak.
EDGE_SHARE = 0.1
# A location has stopped reporting once its next report is overdue by more than this many days.
REPORTING_GAP_DAYS = 14

_WAVES_SCHEMA = (
    "location string, wave int, onset_date date, peak_date date, end_date date, peak_level double, "
    "cases bigint, has_fallen boolean, next_due date"
)


def epidemic_waves(reports: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return one row per location and `wave`, numbered from 1, plus wave 0 for any residual cases.

    `peak_level` is the smoothed daily case count at `peak_date`, and `cases` is the total from
    `onset_date` to `end_date`. A location's rows sum to its total cases: wave 0 holds cases outside
    any wave, including those with a null date or dated after their arrival.

    `status` is `ended` once the level has fallen to half its peak. Until then it is `ongoing`, or
    `stopped_reporting` if the location had stopped reporting by `as_of`, which defaults to the
    latest report date across all locations. Wave 0 has status `outside_waves`.
    """
    valid_date = F.when(delay_days() >= 0, F.col("report_date")).alias("report_date")
    case_reports = drop_nulls(reports, "location", "new_cases")
    as_of = as_of or case_reports.agg(F.max(valid_date)).first()[0]
    daily = case_reports.groupBy("location", valid_date).agg(
        F.sum("new_cases").alias("cases")
    )
    status = (
        F.when(F.col("wave") == 0, "outside_waves")
        .when(F.col("has_fallen"), "ended")
        .when(
            F.date_add("next_due", REPORTING_GAP_DAYS) < F.lit(as_of),
            "stopped_reporting",
        )
        .otherwise("ongoing")
    )
    resampled = _resample_daily(repartition_by_location(daily, reports))
    waves = map_series(_smooth_daily_rates(resampled), _summarize_waves, _WAVES_SCHEMA)
    return waves.withColumn("status", status).drop("has_fallen", "next_due")


def _resample_daily(daily: DataFrame) -> DataFrame:
    """Distribute each report over the days it covers, as integer `cases` and a daily `rate`.

    `habit` is the location's reporting cadence: the median days between reports with cases. A
    report covers the days since the previous one, up to `2 * habit - 1`, because longer gaps
    contain true zeros or missing reports. The rate is null where unknown: for undated rows,
    isolated rows with long gaps on both sides, and trailing zeros the next report may still cover.
    """
    day, cases, cadence, span = (
        F.col(name) for name in ("report_date", "cases", "habit", "cover")
    )
    by_location = Window.partitionBy("location")
    preceding_window = date_ordered_window().rowsBetween(Window.unboundedPreceding, -1)
    bfill_window = by_location.orderBy(day.desc())

    case_day = F.when(cases > 0, day)
    gap = F.datediff(case_day, F.max(case_day).over(preceding_window))
    days = F.least(F.coalesce("gap", cadence), 2 * cadence - 1)
    row_span = F.struct(
        F.date_sub(day, days - 1).alias("first"), days.alias("days"), cases
    )
    min_gap = F.least(
        F.datediff(day, "previous_day"),
        F.datediff(F.lead(day).over(date_ordered_window()), day),
    )
    pending = (
        F.datediff(F.max(day).over(by_location), F.max(case_day).over(by_location))
        < cadence
    )
    df = (
        daily.withColumns(
            {"gap": gap, "previous_day": F.lag(day).over(date_ordered_window())}
        )
        .withColumn(
            "habit", F.coalesce(F.median("gap").over(by_location).cast("int"), F.lit(1))
        )
        .withColumns(
            {
                "has_company": min_gap <= cadence + REPORTING_GAP_DAYS,
                "awaiting": pending,
            }
        )
        .withColumn(
            "cover",
            F.last(F.when(cases > 0, row_span), ignorenulls=True).over(bfill_window),
        )
        .withColumn("own_day", day)
    )

    first_day = F.greatest(F.least(span["first"], day), F.date_add("previous_day", 1))
    offset = F.datediff(day, span["first"])
    allocated = F.when(
        offset >= 0, F.call_function("div", span["cases"] + offset, span["days"])
    )
    rate = F.when(offset >= 0, span["cases"] / span["days"]).otherwise(0.0)
    unallocated = F.when(
        day.isNull() | ((cases < 0) & (day == F.col("own_day"))), cases
    )
    is_rate_known = F.col("has_company") & ~(span.isNull() & F.col("awaiting"))
    return df.withColumn(
        "report_date", F.explode_outer(F.sequence(first_day, day))
    ).select(
        "location",
        "report_date",
        "habit",
        (allocated.otherwise(0) + unallocated.otherwise(0)).alias("cases"),
        F.when(is_rate_known, rate).alias("rate"),
    )


def _smooth_daily_rates(daily: DataFrame) -> DataFrame:
    week_window = day_range_window(-3, 3)
    level = F.when(
        F.col("rate").isNotNull(), F.avg(median_of("week")).over(week_window)
    )
    return daily.withColumn("week", F.collect_list("rate").over(week_window)).select(
        "location", "report_date", "habit", "cases", level.alias("level")
    )


def _summarize_waves(batch: SeriesBatch) -> pa.Table:
    """Summarize each segment from one trough to the next, or to the end of the series."""
    levels = batch["level"]
    dates = batch["report_date"]
    is_rise_start = _find_rise_starts(batch)
    segment_starts = np.union1d(batch.starts, np.flatnonzero(is_rise_start))
    lengths = np.diff(segment_starts, append=len(levels))
    is_wave = is_rise_start[segment_starts]
    peak_levels = np.fmax.reduceat(levels, segment_starts).repeat(lengths)
    first = segment_starts[is_wave]
    last = (segment_starts + lengths - 1)[is_wave]

    at_peak = np.flatnonzero(levels == peak_levels)
    in_wave = np.flatnonzero(levels >= EDGE_SHARE * peak_levels)
    valid = np.flatnonzero(~np.isnan(levels))
    onset, peak = (idx[idx.searchsorted(first)] for idx in (in_wave, at_peak))
    end, last_valid = (
        idx[idx.searchsorted(last, side="right") - 1] for idx in (in_wave, valid)
    )
    series = batch.starts.searchsorted(first, side="right") - 1
    cumulative_cases = np.concatenate([[0], batch["cases"].cumsum()])
    cases = cumulative_cases[end + 1] - cumulative_cases[onset]
    waves = pa.table(
        {
            "location": batch.rows["location"].take(first),
            "wave": (np.arange(len(first)) - series.searchsorted(series) + 1).astype(
                np.int32
            ),
            "onset_date": dates[onset],
            "peak_date": dates[peak],
            "end_date": dates[end],
            "peak_level": levels[peak],
            "cases": cases,
            "has_fallen": levels[last_valid] * MIN_CHANGE_RATIO <= levels[peak],
            "next_due": dates[last_valid] + batch["habit"][last_valid],
        }
    )

    residual = np.add.reduceat(batch["cases"], batch.starts)
    np.subtract.at(residual, series, cases)
    wave_zero = pa.table(
        {
            "location": batch.rows["location"].take(batch.starts),
            "wave": np.zeros(len(residual), np.int32),
            "cases": residual,
        }
    )
    return pa.concat_tables(
        [waves, wave_zero.filter(residual != 0)], promote_options="default"
    )


def _find_rise_starts(batch: SeriesBatch) -> np.ndarray:
    """Return a mask of the first day after each trough that precedes a significant rise."""
    levels = batch["level"]
    is_rise_start = np.zeros(len(levels), bool)
    # Per-series state: direction, extremum since the last reversal, and the index after the trough.
    rising = np.zeros(len(batch.starts), bool)
    extremum = np.zeros(len(batch.starts))
    candidate_start = batch.starts.copy()
    for series, idx in batch.in_step():
        level, falling = levels[idx], ~rising[series]
        is_new_extremum = np.where(
            falling, level <= extremum[series], level > extremum[series]
        )
        is_reversal = ~is_new_extremum & _is_significant_change(level, extremum[series])
        is_rise_start[candidate_start[series[is_reversal & falling]]] = True
        is_trough = np.where(falling, is_new_extremum, is_reversal)
        candidate_start[series[is_trough]] = idx[is_trough] + 1
        extremum[series] = np.where(
            is_new_extremum | is_reversal, level, extremum[series]
        )
        rising[series] ^= is_reversal
    return is_rise_start


def _is_significant_change(level_a: np.ndarray, level_b: np.ndarray) -> np.ndarray:
    low = np.minimum(level_a, level_b)
    high = np.maximum(level_a, level_b)
    return (high >= MIN_CHANGE_RATIO * low) & (
        np.sqrt(high) - np.sqrt(low) >= MIN_SQRT_CHANGE
    )
