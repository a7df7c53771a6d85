"""Backtest the weekly forecast using only the data available at each historical cutoff.

Late-arriving reports leave the latest week incomplete, so training on complete weeks would cause
training-serving skew. Each example therefore uses point-in-time features as of its own cutoff. Its
label is treated as available two weeks later, and only cutoffs from then on train on it.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiledger.functions.dates import arrival_day, week_start
from epiledger.functions.measures import non_negative, total_where
from epiledger.models.features import FORECAST_FEATURES, weekly_features_from_daily
from epiledger.operators.filters import drop_nulls
from epiledger.operators.partitioning import repartition_by_location
from epiledger.sinks.folders import write_table
from epiledger.study import DateRange
from epiledger.workspace import materialize

# First and last forecast cutoff dates, both Mondays.
CUTOFFS = DateRange(date(2020, 2, 3), date(2020, 5, 25))

_FEATURE_WEEKS = 3
_SETTLING_WEEKS = 2
_TRAINING_WEEKS = 6
_RIDGE_PENALTY = 5.0
# Residuals are bucketed by known case count because small counts are noisier.
_BAND_EDGES = (1, 10, 100)
_ERROR_DECIMALS = 2


def backtest_forecast(
    reports: DataFrame,
    scores_folder: str,
    cutoffs: DateRange = CUTOFFS,
    coverage: float = 0.8,
) -> DataFrame:
    """Forecast one week ahead per `cutoff_date` and location that reported in the previous week.

    `known_cases` is the previous week's count as of the cutoff, and `actual_cases` is the latest
    count for the forecast week. `low_cases` and `high_cases` bound a prediction interval spanning
    the central `coverage` fraction of past residuals, rounded to whole cases. Writes per-cutoff
    metrics to `scores_folder`: mean absolute log error for the model and for the naive
    `known_cases` baseline, and the observed interval coverage.
    """
    if cutoffs.start.weekday() or cutoffs.end.weekday():
        raise ValueError("cut-offs must be Mondays")
    examples = materialize(_build_examples(reports, cutoffs))
    # Models and quantiles have only a few rows per cutoff, so both are safe to broadcast.
    models = F.broadcast(_fit_models(examples, cutoffs))
    training_examples = _expand_to_training_cutoffs(examples, cutoffs).join(
        models, "cutoff_date"
    )
    quantiles = F.broadcast(_error_quantiles(training_examples, coverage))

    def predict_cases(residual: Column) -> Column:
        return non_negative(F.expm1(F.col("level") + _predicted_change() + residual))

    forecasts = materialize(
        examples.join(models, "cutoff_date")
        .join(quantiles, ["cutoff_date", "band"], "left")
        .select(
            "cutoff_date",
            "location",
            "known_cases",
            "actual_cases",
            predict_cases(F.lit(0)).alias("forecast_cases"),
            F.floor(predict_cases(F.least("low_error", F.lit(0))))
            .cast("double")
            .alias("low_cases"),
            F.ceil(predict_cases(F.greatest("high_error", F.lit(0))))
            .cast("double")
            .alias("high_cases"),
        )
    )
    write_table(_score_forecasts(forecasts), scores_folder)
    return forecasts


def _build_examples(reports: DataFrame, cutoffs: DateRange) -> DataFrame:
    """Build point-in-time features (`terms`) and labels (`change`) per cutoff and location."""
    min_cutoff = cutoffs.start - timedelta(weeks=_SETTLING_WEEKS + _TRAINING_WEEKS - 1)
    input_range = DateRange(
        min_cutoff - timedelta(weeks=_FEATURE_WEEKS), cutoffs.end + timedelta(days=6)
    )
    known_from = F.next_day(F.greatest("report_date", arrival_day()), "Monday").alias(
        "known_from"
    )
    daily = materialize(
        drop_nulls(
            reports.filter(input_range.contains("report_date")), "location", "new_cases"
        )
        .groupBy("location", "report_date", known_from)
        .agg(F.sum("new_cases").alias("new_cases"))
    )

    cutoff_dates = (
        F.date_add(week_start(), 7 * weeks) for weeks in range(1, _FEATURE_WEEKS + 1)
    )
    # Explode by cutoff after repartitioning by location to avoid shuffling the replicated rows.
    snapshots = (
        repartition_by_location(daily, reports)
        .withColumn("cutoff_date", F.explode(F.array(*cutoff_dates)))
        .filter(
            F.col("cutoff_date").between(
                F.greatest("known_from", F.lit(min_cutoff)), cutoffs.end
            )
        )
        .groupBy("location", "cutoff_date", "report_date")
        .agg(F.sum("new_cases").alias("cases"))
    )
    latest_features = (
        weekly_features_from_daily(
            snapshots, cutoffs.start - timedelta(days=1), per=["cutoff_date"]
        )
        .filter(F.date_add("week_start", 7) == F.col("cutoff_date"))
        .withColumn("known_cases", non_negative("cases"))
        .select("location", "cutoff_date", "known_cases", *FORECAST_FEATURES)
    )

    arrived_in_time = F.col("known_from") <= F.date_add(
        week_start(), 7 * _SETTLING_WEEKS
    )
    by_week = repartition_by_location(
        daily.withColumn("cutoff_date", week_start()), reports, "cutoff_date"
    )
    outcomes = by_week.groupBy("location", "cutoff_date").agg(
        F.sum("new_cases").alias("actual"),
        total_where(arrived_in_time, "new_cases").alias("settled"),
    )
    return latest_features.join(outcomes, ["location", "cutoff_date"], "left").select(
        "cutoff_date",
        "location",
        "known_cases",
        "level",
        non_negative("actual").alias("actual_cases"),
        sum((F.col("known_cases") >= edge).cast("int") for edge in _BAND_EDGES).alias(
            "band"
        ),
        F.array(F.lit(1.0), *FORECAST_FEATURES).alias("terms"),
        (F.log1p(non_negative("settled")) - F.col("level")).alias("change"),
    )


def _expand_to_training_cutoffs(df: DataFrame, cutoffs: DateRange) -> DataFrame:
    """Replicate each row for every later `cutoff_date` whose training window includes it."""
    week_offsets = range(_SETTLING_WEEKS, _SETTLING_WEEKS + _TRAINING_WEEKS)
    later_cutoffs = F.array(
        *(F.date_add("cutoff_date", 7 * weeks) for weeks in week_offsets)
    )
    return df.withColumn("cutoff_date", F.explode(later_cutoffs)).filter(
        cutoffs.contains("cutoff_date")
    )


def _fit_models(examples: DataFrame, cutoffs: DateRange) -> DataFrame:
    """Fit ridge regression `weights` per cutoff, aggregating all normal equations in one pass.

    Large changes are downweighted because they are usually unpredictable backlogs or corrections.
    """
    num_terms = len(FORECAST_FEATURES) + 1
    label = F.col("change")
    weighted = F.transform(
        "terms", lambda term: term / F.greatest(label * label, F.lit(1))
    )
    augmented = F.array_append("terms", label)
    products = F.flatten(
        F.transform(weighted, lambda a: F.transform(augmented, lambda b: a * b))
    )
    sums = (
        examples.select("cutoff_date", F.posexplode(products).alias("cell", "product"))
        .groupBy("cutoff_date", "cell")
        .sum("product")
    )
    cutoff_dates = [
        cutoffs.start + timedelta(days=days) for days in range(0, cutoffs.days, 7)
    ]
    equations = {
        cutoff: _RIDGE_PENALTY * np.eye(num_terms, num_terms + 1)
        for cutoff in cutoff_dates
    }
    for cutoff, flat_index, value in _expand_to_training_cutoffs(
        sums, cutoffs
    ).collect():
        equations[cutoff].flat[flat_index] += value
    weights = [
        (cutoff, np.linalg.solve(matrix[:, :-1], matrix[:, -1]).tolist())
        for cutoff, matrix in equations.items()
    ]
    return examples.sparkSession.createDataFrame(
        weights, "cutoff_date date, weights array<double>"
    )


def _predicted_change() -> Column:
    terms = F.zip_with("terms", "weights", lambda term, weight: term * weight)
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)


def _error_quantiles(training_examples: DataFrame, coverage: float) -> DataFrame:
    """Compute residual quantiles per cutoff and band from a histogram of rounded residuals."""
    error = F.col("error")
    cdf = F.col("share")
    tail_prob = (1 - coverage) / 2
    by_band = Window.partitionBy("cutoff_date", "band")
    rounded_residual = F.round(
        F.col("change") - _predicted_change(), _ERROR_DECIMALS
    ).alias("error")
    return (
        training_examples.groupBy("cutoff_date", "band", rounded_residual)
        .count()
        .withColumn(
            "share",
            F.sum("count").over(by_band.orderBy(error)) / F.sum("count").over(by_band),
        )
        .groupBy("cutoff_date", "band")
        .agg(
            F.min(F.when(cdf >= tail_prob, error)).alias("low_error"),
            F.min(F.when(cdf >= 1 - tail_prob, error)).alias("high_error"),
        )
    )


def _score_forecasts(forecasts: DataFrame) -> DataFrame:
    actual = F.col("actual_cases")

    def mean_abs_log_error(forecast_col: str) -> Column:
        return F.avg(F.abs(F.log1p(forecast_col) - F.log1p(actual)))

    return forecasts.groupBy("cutoff_date").agg(
        F.count("*").alias("locations"),
        mean_abs_log_error("forecast_cases").alias("forecast_error"),
        mean_abs_log_error("known_cases").alias("known_cases_error"),
        F.avg(
            actual.between(F.col("low_cases"), F.col("high_cases")).cast("int")
        ).alias("inside"),
    )
