"""Weekly per-location features for the forecasting models.

All features use a log scale so that outbreaks of different sizes are comparable. To prevent
leakage, no feature uses data dated after its own week.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiledger.functions.dates import days_since
from epiledger.functions.measures import non_negative, total_where
from epiledger.operators.series import lag_weeks
from epiledger.operators.totals import case_series

SURGE_FEATURES = (
    "level",
    "low_level",
    "growth",
    "earlier_growth",
    "missing_days",
    "backlog",
)
FORECAST_FEATURES = (
    *SURGE_FEATURES,
    "closing_pace",
    "corrections",
    "trusted_growth",
    "trusted_earlier_growth",
    "earlier_missing_days",
    "earlier_backlog",
)

# Noise dominates weekly counts below the first threshold and is negligible above the second.
_FEW_CASES, _MANY_CASES = 10, 50
_CLOSING_DAYS = 3


def weekly_features(reports: DataFrame, week_end: date) -> DataFrame:
    """Compute `cases` and features per location and week; weeks end on `week_end`'s weekday."""
    return weekly_features_from_daily(case_series(reports), week_end)


def weekly_features_from_daily(
    daily: DataFrame, week_end: date, per: Sequence[str] = ()
) -> DataFrame:
    """Compute `weekly_features` from daily `cases`, grouped by location and the `per` columns."""
    day_of_week = F.pmod(days_since(week_end) - 1, 7)
    weekly = (
        daily.withColumn("week_start", F.date_sub("report_date", day_of_week))
        .groupBy("location", *per, "week_start")
        .agg(
            F.sum("cases").alias("cases"),
            F.count("*").alias("days"),
            F.max("cases").alias("busiest_day"),
            F.sum(non_negative("cases")).alias("uncorrected_cases"),
            total_where(day_of_week >= 7 - _CLOSING_DAYS, "cases").alias(
                "closing_cases"
            ),
        )
    )
    cases, days = F.col("cases"), F.col("days")
    level = _log_cases(cases)
    level_lag1, level_lag2 = (_log_cases(lag_weeks("cases", n, per)) for n in (1, 2))
    mean_excluding_peak = F.coalesce(
        F.try_divide(cases - F.col("busiest_day"), days - 1), cases
    )
    base_features = {
        "level": level,
        "low_level": _log_cases(F.least(cases, F.lit(_FEW_CASES))),
        "growth": level - level_lag1,
        "earlier_growth": level_lag1 - level_lag2,
        "closing_pace": _log_cases(F.col("closing_cases") / _CLOSING_DAYS * 7) - level,
        # Bias in the level caused by missing days, negative counts or a single-day spike.
        "missing_days": _log_cases(cases / days * 7) - level,
        "corrections": _log_cases(F.col("uncorrected_cases")) - level,
        "backlog": level - _log_cases(mean_excluding_peak * days),
    }
    reliability_weight = _log_cases(F.least(cases, F.lit(_MANY_CASES)))
    derived_features = {
        "trusted_growth": reliability_weight * F.col("growth"),
        "trusted_earlier_growth": reliability_weight * F.col("earlier_growth"),
        "earlier_missing_days": F.zeroifnull(lag_weeks("missing_days", per=per)),
        "earlier_backlog": F.zeroifnull(lag_weeks("backlog", per=per)),
    }
    features = weekly.withColumns(base_features).withColumns(derived_features)
    return features.select(
        "location", *per, "week_start", "cases", *base_features, *derived_features
    )


def _log_cases(cases: Column) -> Column:
    return F.log1p(non_negative(cases))
