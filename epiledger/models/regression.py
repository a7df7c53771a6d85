"""Least-squares regressions solved from moments aggregated in a single Spark pass."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiledger.functions.dates import month_start
from epiledger.functions.measures import per_million
from epiledger.operators.filters import drop_nulls
from epiledger.operators.population import populated_places
from epiledger.operators.series import lag_weeks
from epiledger.operators.totals import daily_cases, weekly_totals

CASE_WEEKS = ("same_week", "one_week_before", "two_weeks_before")
# Below this correlation matrix determinant, predictors are collinear up to rounding error.
COLLINEARITY_THRESHOLD = 1e-12


def fit_monthly_growth_rates(reports: DataFrame, min_days: int = 7) -> DataFrame:
    """Fit a log-linear trend to the positive daily case counts per location and month.

    `growth_rate` is the slope per day, and `start_cases` is the fitted count on the first day of
    the month.
    """
    log_cases = F.log("cases")
    day_offset = F.dayofmonth("report_date") - 1
    return (
        daily_cases(reports)
        .filter(F.col("cases") > 0)
        .groupBy("location", month_start().alias("month_start"))
        .agg(
            F.count("*").cast("int").alias("days_used"),
            F.regr_slope(log_cases, day_offset).alias("growth_rate"),
            F.exp(F.regr_intercept(log_cases, day_offset)).alias("start_cases"),
        )
        .filter(F.col("days_used") >= min_days)
    )


def regress_deaths_on_cases(
    reports: DataFrame, populations: DataFrame, min_observations: int = 30
) -> DataFrame:
    """Regress weekly deaths on cases at lags of 0 to 2 weeks, with an intercept, per continent.

    All values are per million. An observation is a location-week with data for that week and the
    previous two. Coefficients are null if there are too few observations or no unique solution.
    """
    weekly = weekly_totals(reports).join(populated_places(populations), "location")
    observations = weekly.select(
        "continent",
        per_million("deaths").alias("deaths"),
        *(
            per_million(lag_weeks("cases", n)).alias(name)
            for n, name in enumerate(CASE_WEEKS)
        ),
    )
    return _fit_three_predictors(
        drop_nulls(observations, *CASE_WEEKS),
        "continent",
        CASE_WEEKS,
        "deaths",
        min_observations,
    )


def _fit_three_predictors(
    df: DataFrame,
    group_col: str,
    predictors: Sequence[str],
    outcome: str,
    min_observations: int,
) -> DataFrame:
    """Solve each group's normal equations by Cramer's rule, using covariances for precision."""
    variables = [*predictors, outcome]
    moments = df.groupBy(group_col).agg(
        F.count("*").alias("observations"),
        F.least(*(F.max(name) - F.min(name) for name in predictors)).alias(
            "least_range"
        ),
        *(F.avg(name).alias(f"mean_{name}") for name in variables),
        *(
            F.covar_pop(a, b).alias(f"{a}_with_{b}")
            for a, b in product(predictors, variables)
        ),
    )

    def determinant(columns: Sequence[str]) -> Column:
        (a, b, c), (d, e, f), (g, h, i) = (
            [F.col(f"{row}_with_{column}") for column in columns] for row in predictors
        )
        return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

    var_x1, var_x2, var_x3 = (F.col(f"{name}_with_{name}") for name in predictors)
    covariance_det = determinant(predictors)
    is_solvable = (
        (F.col("observations") >= min_observations)
        & (F.col("least_range") > 0)
        & (covariance_det > COLLINEARITY_THRESHOLD * var_x1 * var_x2 * var_x3)
    )
    slopes = {
        name: determinant([outcome if other == name else other for other in predictors])
        / F.when(is_solvable, covariance_det)
        for name in predictors
    }
    mean_contribution = sum(F.col(name) * F.col(f"mean_{name}") for name in predictors)
    intercept = (F.col(f"mean_{outcome}") - mean_contribution).alias("intercept")
    return moments.withColumns(slopes).select(
        group_col, "observations", intercept, *predictors
    )
