"""Back-project cases from report dates to infection dates.

Uses Richardson-Lucy deconvolution, the EM algorithm for Poisson counts with a known delay
distribution. It stops after a fixed number of iterations to avoid overfitting to noise.
"""

from collections.abc import Mapping
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiledger.functions.batches import as_lists, as_matrix
from epiledger.functions.dates import days_since
from epiledger.operators.filters import filter_by_date_range
from epiledger.operators.series import dense_counts
from epiledger.operators.totals import sum_cases_by_period
from epiledger.study import STUDY_WINDOW, DateRange

# Relative frequency of each infection-to-report delay, keyed by number of days.
REPORTING_DELAY = {3: 1, 4: 2, 5: 3, 6: 4, 7: 3, 8: 2, 9: 1}


def back_project(
    reports: DataFrame,
    window: DateRange = STUDY_WINDOW,
    delay_weights: Mapping[int, float] = REPORTING_DELAY,
    iterations: int = 20,
) -> DataFrame:
    """Estimate `infections` per location and `infection_date`.

    Covers every infection date that could produce a report within the window. Missing and negative
    daily counts are treated as 0, and locations with no cases are excluded.
    """
    delay_probs = _delay_matrix(window.days, delay_weights)
    start_date = window.start - timedelta(days=max(delay_weights))

    @F.arrow_udf("array<double>")
    def deconvolve(case_lists: pa.Array) -> pa.Array:
        cases = as_matrix(case_lists)
        infections = np.ones((len(cases), len(delay_probs)))
        for _ in range(iterations):
            ratio = np.divide(
                cases,
                infections @ delay_probs,
                out=np.zeros_like(cases),
                where=cases > 0,
            )
            infections *= ratio @ delay_probs.T / delay_probs.sum(axis=1)
        return as_lists(infections.ravel(), len(cases))

    return (
        sum_cases_by_period(
            filter_by_date_range(reports, window), days_since(window.start).alias("day")
        )
        .filter(F.col("cases") > 0)
        .groupBy("location")
        .agg(dense_counts("day", "cases", window.days).alias("cases"))
        .select(
            "location",
            F.posexplode_outer(deconvolve("cases")).alias("day", "infections"),
        )
        .select(
            "location",
            F.date_add(F.lit(start_date), "day").alias("infection_date"),
            "infections",
        )
    )


def _delay_matrix(report_days: int, delay_weights: Mapping[int, float]) -> np.ndarray:
    """Build the matrix of probabilities that an infection on day `row` is reported on day `column`."""
    min_delay = min(delay_weights)
    max_delay = max(delay_weights)
    shape = (report_days + max_delay - min_delay, report_days)
    bands = (
        weight * np.eye(*shape, delay - max_delay)
        for delay, weight in delay_weights.items()
    )
    return sum(bands) / sum(delay_weights.values())
