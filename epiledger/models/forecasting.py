"""Forecast one or two weeks ahead with linear models pooled across locations.

A single location's history is too short and noisy to train on, so each location-week is one
training example for a shared model.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiledger.functions.measures import non_negative
from epiledger.models.features import FORECAST_FEATURES, SURGE_FEATURES, weekly_features
from epiledger.operators.filters import drop_nulls
from epiledger.operators.series import lead_weeks
from epiledger.study import STUDY_WINDOW
from epiledger.workspace import materialize

# The last Sunday of the study window.
SURGE_TRAINING_END = date(2020, 4, 5)
# A surge requires both a minimum weekly case count and a minimum week-over-week ratio.
SURGE_MIN_CASES = 10
SURGE_FACTOR = 1.5

_RIDGE_PENALTY = 1e-3


def forecast_cases(
    reports: DataFrame,
    as_of: date = STUDY_WINDOW.end,
    horizons: Sequence[int] = (1, 2),
    training_weeks: int = 6,
) -> DataFrame:
    """Forecast weekly cases for each location that reported in the week ending on `as_of`.

    Fits one regression per horizon to the change in log cases, using the latest weeks whose labels
    were available on `as_of`. Later rows only populate `actual_cases`, for evaluation.
    """
    last_week = as_of - timedelta(days=6)
    start_date = last_week - timedelta(weeks=max(horizons) + training_weeks + 1)
    in_range = F.col("report_date").between(
        start_date, as_of + timedelta(weeks=max(horizons))
    )
    outcomes = {f"after_{n}": non_negative(lead_weeks("cases", n)) for n in horizons}
    weekly = materialize(
        weekly_features(reports.filter(in_range), as_of).withColumns(outcomes)
    )

    def build_forecast(weeks_ahead: int) -> Column:
        actual = F.col(f"after_{weeks_ahead}")
        max_week = last_week - timedelta(weeks=weeks_ahead)
        is_training = F.col("week_start").between(
            max_week - timedelta(weeks=training_weeks - 1), max_week
        )
        predicted_change = _fit_score_expression(
            LinearRegression(solver="normal", regParam=_RIDGE_PENALTY),
            weekly.filter(is_training).withColumn(
                "label", F.log1p(actual) - F.col("level")
            ),
            FORECAST_FEATURES,
        )
        return F.struct(
            F.lit(weeks_ahead).alias("weeks_ahead"),
            non_negative("cases").alias("last_week_cases"),
            actual.alias("actual_cases"),
            non_negative(F.expm1(F.col("level") + predicted_change)).alias(
                "forecast_cases"
            ),
        )

    forecasts = F.array(*map(build_forecast, horizons))
    return weekly.filter(F.col("week_start") == last_week).select(
        "location", F.inline(forecasts)
    )


def predict_surge_probabilities(
    reports: DataFrame, training_end: date = SURGE_TRAINING_END
) -> DataFrame:
    """Predict the next week's surge probability for each reported week after `training_end`.

    Trains a logistic regression on rows dated up to `training_end`, the last day of a week.
    Weeks with no reports in the following week are excluded because they have no label.
    """
    next_count = F.col("next_cases")
    is_surge = (next_count >= SURGE_MIN_CASES) & (
        next_count >= SURGE_FACTOR * F.col("cases")
    )
    next_cases = lead_weeks("cases").alias("next_cases")
    weekly = weekly_features(reports, training_end).select(
        "location", "week_start", "cases", next_cases, *SURGE_FEATURES
    )
    examples = materialize(
        drop_nulls(weekly, "next_cases").withColumn("surged", is_surge)
    )
    is_training = F.date_add("week_start", 13) <= training_end
    log_odds = _fit_score_expression(
        LogisticRegression(family="binomial", regParam=_RIDGE_PENALTY),
        examples.filter(is_training).withColumn(
            "label", F.col("surged").cast("double")
        ),
        SURGE_FEATURES,
    )
    probability = (1 / (1 + F.exp(-log_odds))).alias("surge_probability")
    return examples.filter(F.col("week_start") > training_end).select(
        "location", "week_start", "cases", "surged", probability
    )


def _fit_score_expression(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    features: Sequence[str],
) -> Column:
    """Fit a model to `label` and return its linear predictor as a Column; 0 for empty input."""
    if examples.isEmpty():
        return F.lit(0.0)
    model = estimator.fit(
        examples.withColumn("features", array_to_vector(F.array(*features)))
    )
    terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
    return sum((F.col(name) * weight for name, weight in terms), F.lit(model.intercept))
