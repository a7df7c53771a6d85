"""Estimate undetected infections from the delay-adjusted case fatality ratio (CFR).

Deaths are underreported far less than cases, so the factor by which the CFR exceeds the known
infection fatality ratio measures case underreporting. Recent cases are right-censored, so each is
weighted by the probability that its outcome is known (Nishiura et al., 2009; Russell et al., 2020).
"""

from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiledger.functions.dates import delay_days
from epiledger.functions.measures import non_negative, normal_cdf
from epiledger.operators.filters import filter_countries, drop_nulls
from epiledger.operators.population import with_population
from epiledger.operators.totals import case_and_death_totals
from epiledger.workspace import materialize


@dataclass(frozen=True)
class Assumptions:
    """Epidemiological parameters taken from external sources."""

    # Infection fatality ratio and its log-scale standard deviation.
    fatality: float = 0.01
    fatality_spread: float = 0.3
    # Median and log-scale standard deviation of the log-normal report-to-death delay.
    median_days_to_death: float = 9.1
    days_to_death_spread: float = 0.84
    # Pseudo-count of deaths that shrinks each location's CFR towards the pooled country CFR.
    prior_deaths: float = 2.0

    def outcome_known(self, days: Column) -> Column:
        """Return the probability of a known outcome by the end of day `days` after the report."""
        log_ratio = F.log((days + 0.5) / self.median_days_to_death)
        return normal_cdf(log_ratio / self.days_to_death_spread)


def estimate_undetected_cases(
    reports: DataFrame,
    populations: DataFrame,
    assumptions: Assumptions = Assumptions(),
    confidence: float = 0.95,
) -> DataFrame:
    """Estimate `infections` and `undetected_share`, with intervals, for each location with cases.

    Intervals cover sampling error in the death count and uncertainty in the infection fatality
    ratio. Estimates are capped at the population, if known, then floored at the reported cases.
    """
    outcomes = materialize(_aggregate_outcomes(reports, assumptions))
    pooled = filter_countries(outcomes).agg(
        F.try_divide(F.sum("deaths"), F.sum("resolved_cases"))
    )
    prior_cfr = F.greatest(pooled.scalar(), F.lit(assumptions.fatality))
    prior_cases = assumptions.prior_deaths / prior_cfr
    posterior_deaths = F.col("deaths") + assumptions.prior_deaths
    cases = F.col("reported_cases")
    population = F.col("population")
    point_estimate = cases * F.col("fatality_ratio") / assumptions.fatality
    log_stddev = F.sqrt(1 / posterior_deaths + assumptions.fatality_spread**2)

    def estimate_infections(z_score: float) -> Column:
        estimate = point_estimate * F.exp(z_score * log_stddev)
        return F.greatest(F.least(estimate, F.when(population > 0, population)), cases)

    z_critical = NormalDist().inv_cdf((1 + confidence) / 2)
    z_scores = {"": 0.0, "_low": -z_critical, "_high": z_critical}
    return (
        with_population(outcomes, populations, "left")
        .withColumn(
            "fatality_ratio", posterior_deaths / (F.col("resolved_cases") + prior_cases)
        )
        .withColumns(
            {f"infections{sfx}": estimate_infections(z) for sfx, z in z_scores.items()}
        )
        .withColumns(
            {
                f"undetected_share{sfx}": 1 - cases / F.col(f"infections{sfx}")
                for sfx in z_scores
            }
        )
        .drop("resolved_cases")
    )


def _aggregate_outcomes(reports: DataFrame, assumptions: Assumptions) -> DataFrame:
    """Aggregate cases, deaths and resolved cases per location, as of its latest report date.

    All of a location's rows are counted. Cases with a null date or dated after their arrival have
    no age and do not affect the latest date. They are assumed to be resolved in the same
    proportion as the location's other cases.
    """
    day, cases = F.col("day"), F.col("cases")
    age = F.datediff(F.max(day).over(Window.partitionBy("location")), day)
    dated = F.when(day.isNotNull(), non_negative(cases))
    known_share = F.try_divide(
        F.sum(dated * assumptions.outcome_known(F.col("age"))), F.sum(dated)
    )
    return (
        drop_nulls(reports, "location")
        .groupBy(
            "location", F.when(delay_days() >= 0, F.col("report_date")).alias("day")
        )
        .agg(*case_and_death_totals())
        .withColumn("age", age)
        .groupBy("location")
        .agg(
            F.sum(cases).alias("reported_cases"),
            non_negative(F.sum("deaths")).alias("deaths"),
            (F.sum(cases) * F.coalesce(known_share, F.lit(1.0))).alias(
                "resolved_cases"
            ),
        )
        .filter(F.col("reported_cases") > 0)
    )
