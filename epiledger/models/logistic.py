"""Fit logistic growth curves to cumulative cases.

The curve is `final_size / (1 + exp(-growth_rate * (day - midpoint)))`. A series with two waves has
several local minima, so a grid search selects the initial parameters and bounded
Levenberg-Marquardt iterations refine them. Both stages are vectorised across locations.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiledger.functions.dates import days_since
from epiledger.operators.filters import filter_by_date_range
from epiledger.operators.series import collect_sorted_series, with_running_cases
from epiledger.operators.totals import case_series
from epiledger.study import STUDY_WINDOW, DateRange

# Bounds on final size (as a multiple of the maximum total), growth rate and midpoint.
LOWER_BOUNDS = np.array([0.5, 0.01, 0.0])
UPPER_BOUNDS = np.array([100.0, 1.0, 200.0])

_FIELDS = ("final_size", "growth_rate", "midpoint", "rmse")
_GRID_RATES, _GRID_MIDPOINTS = 16, 81
_MAX_ITERATIONS = 30
_LOCATIONS_PER_BATCH = 500


def fit_logistic_curves(
    reports: DataFrame,
    window: DateRange = STUDY_WINDOW,
    min_days: int = 14,
    min_total: int = 100,
) -> DataFrame:
    """Return the least-squares fit and its `rmse` for each location with enough days and cases.

    Day offsets and cumulative cases are both measured from the start of the window.
    """
    fit_udf = F.arrow_udf(_fit_batch, ", ".join(f"{name} double" for name in _FIELDS))
    return (
        with_running_cases(case_series(filter_by_date_range(reports, window)))
        .groupBy("location")
        .agg(
            F.count("*").cast("int").alias("days_used"),
            F.max("total_cases").alias("max_total"),
            collect_sorted_series(
                days_since(window.start).alias("day"), "total_cases"
            ).alias("points"),
        )
        .filter((F.col("days_used") >= min_days) & (F.col("max_total") >= min_total))
        .withColumn("fit", fit_udf("points.day", "points.total_cases"))
        .select("location", "days_used", "max_total", "fit.*")
    )


def _fit_batch(day_lists: pa.Array, total_lists: pa.Array) -> pa.Array:
    chunks = (
        slice(start, start + _LOCATIONS_PER_BATCH)
        for start in range(0, len(day_lists), _LOCATIONS_PER_BATCH)
    )
    fits = np.vstack([_fit(day_lists[chunk], total_lists[chunk]) for chunk in chunks])
    return pa.StructArray.from_arrays(list(fits.T), _FIELDS)


def _fit(day_lists: pa.Array, total_lists: pa.Array) -> np.ndarray:
    """Return a row of `_FIELDS` per location, scaling each series to a maximum of 1 for the fit."""
    lengths = day_lists.value_lengths().to_numpy()
    days = day_lists.flatten().to_numpy()
    indices = np.repeat(np.arange(len(lengths)), lengths), days
    totals, observed_mask = np.zeros((2, len(lengths), days.max() + 1))
    totals[indices], observed_mask[indices] = total_lists.flatten().to_numpy(), 1
    scale = totals.max(axis=1)
    totals /= scale[:, None]
    params, sse = _refine(_grid_search(totals, observed_mask), totals, observed_mask)
    size, rate, midpoint = params.T
    return np.column_stack(
        [size * scale, rate, midpoint, np.sqrt(sse / lengths) * scale]
    )


def _unit_logistic_curves(
    rate: np.ndarray, midpoint: np.ndarray, num_days: int
) -> np.ndarray:
    """Evaluate logistic curves with a final size of 1 on each day, one row per curve."""
    return 1 / (1 + np.exp(-rate[:, None] * (np.arange(num_days) - midpoint[:, None])))


def _solve_final_sizes(
    dot_products: np.ndarray, squared_norms: np.ndarray
) -> np.ndarray:
    """Solve for bounded least-squares final sizes: sum(total * unit curve) / sum(unit curve ** 2)."""
    return (dot_products / squared_norms).clip(LOWER_BOUNDS[0], UPPER_BOUNDS[0])


def _grid_search(totals: np.ndarray, observed_mask: np.ndarray) -> np.ndarray:
    """Search a grid of growth rates and midpoints, using the optimal final size for each pair."""
    rates = np.geomspace(LOWER_BOUNDS[1], UPPER_BOUNDS[1], _GRID_RATES).repeat(
        _GRID_MIDPOINTS
    )
    midpoints = np.tile(
        np.linspace(LOWER_BOUNDS[2], UPPER_BOUNDS[2], _GRID_MIDPOINTS), _GRID_RATES
    )
    unit_curves = _unit_logistic_curves(rates, midpoints, totals.shape[1])
    dot_products = totals @ unit_curves.T
    squared_norms = observed_mask @ unit_curves.T**2
    sizes = _solve_final_sizes(dot_products, squared_norms)
    best = (sizes * (sizes * squared_norms - 2 * dot_products)).argmin(axis=1)
    return np.column_stack(
        [sizes[np.arange(len(best)), best], rates[best], midpoints[best]]
    )


def _refine(
    params: np.ndarray, totals: np.ndarray, observed_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Levenberg-Marquardt and return the refined parameters and sums of squared errors."""
    num_days = totals.shape[1]

    def refit_sizes(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Refit each final size so that steps follow the curved valley of the loss surface."""
        unit_curves = (
            _unit_logistic_curves(params[:, 1], params[:, 2], num_days) * observed_mask
        )
        sizes = _solve_final_sizes(
            (totals * unit_curves).sum(axis=1), (unit_curves**2).sum(axis=1)
        )
        sse = ((totals - sizes[:, None] * unit_curves) ** 2).sum(axis=1)
        return np.column_stack([sizes, params[:, 1:]]), unit_curves, sse

    params, unit_curves, sse = refit_sizes(params)
    damping = np.full(len(params), 1e-3)
    for _ in range(_MAX_ITERATIONS):
        size, rate, midpoint = params.T[:, :, None]
        slope = size * unit_curves * (1 - unit_curves)
        jacobian = np.stack(
            [unit_curves, slope * (np.arange(num_days) - midpoint), -slope * rate],
            axis=1,
        )
        neg_grad = (jacobian @ (totals - size * unit_curves)[:, :, None])[:, :, 0]
        # Hold parameters fixed at active bounds so the free parameters can still be optimised.
        free = ~(
            ((params <= LOWER_BOUNDS) & (neg_grad < 0))
            | ((params >= UPPER_BOUNDS) & (neg_grad > 0))
        )
        normal_matrix = (
            jacobian
            @ jacobian.transpose(0, 2, 1)
            * (free[:, :, None] & free[:, None, :])
        )
        normal_matrix += np.eye(3) * (normal_matrix * damping[:, None, None] + 1e-12)
        step = np.linalg.solve(normal_matrix, (neg_grad * free)[:, :, None])[:, :, 0]
        trial_params, trial_curves, trial_sse = refit_sizes(
            (params + step).clip(LOWER_BOUNDS, UPPER_BOUNDS)
        )
        improved = trial_sse < sse
        params[improved], unit_curves[improved] = (
            trial_params[improved],
            trial_curves[improved],
        )
        sse = np.minimum(sse, trial_sse)
        damping = np.maximum(damping * np.where(improved, 0.2, 5), 1e-9)
    return params, sse
