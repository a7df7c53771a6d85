"""Holt's linear smoothing of daily cases, adapted to handle reporting gaps."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from epiledger.operators.recursion import SeriesBatch, map_series
from epiledger.operators.totals import case_series


def smoothed_case_trend(
    reports: DataFrame, level_gain: float = 0.3, trend_gain: float = 0.1
) -> DataFrame:
    """Return `cases`, smoothed `level` and daily `trend` per report date, without look-ahead.

    Each series is initialized to its first count with zero trend. Across gaps, the level is
    extrapolated along the trend. The gains weight each new observation against the forecast.
    """

    def smooth(batch: SeriesBatch) -> pa.Table:
        days = batch["report_date"].astype(int)
        cases = batch["cases"]
        level = cases.astype(float)
        trend = np.zeros(len(cases))
        for _, idx in batch.in_step(first=1):
            prev_idx = idx - 1
            gap = days[idx] - days[prev_idx]
            forecast = level[prev_idx] + gap * trend[prev_idx]
            level[idx] = level_gain * cases[idx] + (1 - level_gain) * forecast
            slope = (level[idx] - level[prev_idx]) / gap
            trend[idx] = trend_gain * slope + (1 - trend_gain) * trend[prev_idx]
        return batch.rows.append_column("level", [level]).append_column(
            "trend", [trend]
        )

    schema = (
        "location string, report_date date, cases bigint, level double, trend double"
    )
    return map_series(case_series(reports), smooth, schema)
