"""Deduplicate the population register to one row per location and join it to report totals.

The register grows with the data, so joins with it have no broadcast hint: Spark broadcasts it
below the size threshold and shuffles it otherwise. Jobs aggregate their reports before joining,
so the shuffle has no skewed key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiledger.operators.filters import drop_nulls

UNKNOWN_CONTINENT = "Unknown"


def filter_valid_entries(register: DataFrame) -> DataFrame:
    """Drop entries with a null location or population. Zero and negative populations are kept."""
    return drop_nulls(register, "location", "population")


def latest_populations(register: DataFrame, order: str = "row_no") -> DataFrame:
    """Return each location's `population` from its last valid entry, regardless of year."""
    latest_population = F.max_by("population", order).alias("population")
    return filter_valid_entries(register).groupBy("location").agg(latest_population)


def places(register: DataFrame) -> DataFrame:
    """Return each location's `population` and `continent` from its last valid entry."""
    return (
        filter_valid_entries(register)
        .groupBy("location")
        .agg(
            F.max_by("population", "row_no").alias("population"),
            F.max_by(_continent_or_unknown(), "row_no").alias("continent"),
        )
    )


def populated_places(register: DataFrame) -> DataFrame:
    """Return the `places` with a positive population."""
    return places(register).filter(F.col("population") > 0)


def with_population(
    totals: DataFrame, register: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `population` to aggregated rows. An inner join drops locations without a population."""
    return totals.join(latest_populations(register), "location", how)


def with_population_and_continent(totals: DataFrame, register: DataFrame) -> DataFrame:
    """Add `population` and `continent` to aggregated rows, keeping unmatched locations."""
    joined = totals.join(places(register), "location", "left")
    return joined.withColumn("continent", _continent_or_unknown())


def _continent_or_unknown() -> Column:
    return F.coalesce("continent", F.lit(UNKNOWN_CONTINENT))
