"""Entity resolution for misspelt and renamed locations."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiledger.functions.measures import per_million, total_where
from epiledger.operators.components import connected_components
from epiledger.operators.filters import filter_countries, drop_nulls
from epiledger.operators.population import with_population
from epiledger.operators.similar_names import fuzzy_match_names
from epiledger.operators.skew import lookup_join, with_group_aggregates
from epiledger.operators.totals import sum_by_location
from epiledger.workspace import materialize

# Misspellings are assumed to be infrequent. A name is treated as a separate series if it reports on
# at least this many days and has at least this fraction of its suggested match's row count.
OWN_SERIES_DAYS = 21
OWN_SERIES_SHARE = 0.15


def suggest_register_names(reports: DataFrame, register: DataFrame) -> DataFrame:
    """Suggest the closest register name within edit distance 2, if any, for each unmatched name.

    Matching ignores ASCII case and leading or trailing spaces, and treats underscores as spaces.
    """
    registered = drop_nulls(register, "location").select("location")
    reported = filter_countries(reports).select("location").distinct()
    unmatched = reported.join(registered, "location", "left_anti").withColumn(
        "text", _normalized_location()
    )
    matches = fuzzy_match_names(
        unmatched,
        registered.select(
            F.col("location").alias("name"), _normalized_location().alias("text")
        ),
    )
    return matches.select(
        "location",
        F.col("name").alias("suggestion"),
        F.col("distance").alias("edit_distance"),
    )


def recovered_cases_per_million(reports: DataFrame, register: DataFrame) -> DataFrame:
    """Compute cases per million after mapping misspelt names to their suggested matches.

    `recovered_cases` is the part of `total_cases` that the standard per-million report drops. A
    similar name that qualifies as a separate series is more likely a different location, so it is
    not merged: it keeps its own row, with a null rate and the suggested match in `resembles`.
    """
    totals = materialize(
        drop_nulls(reports, "location", "new_cases")
        .groupBy("location")
        .agg(
            F.sum("new_cases").alias("cases"),
            F.count("*").alias("rows"),
            F.count_distinct("report_date").alias("days"),
        )
    )
    target_counts = totals.select(
        F.col("location").alias("suggestion"), F.col("rows").alias("its_rows")
    )
    suggestions = drop_nulls(suggest_register_names(totals, register), "suggestion")
    suggestions = lookup_join(suggestions, target_counts, ["suggestion"], "left")
    is_separate_series = (
        (F.col("edit_distance") > 0)
        & (F.col("days") >= OWN_SERIES_DAYS)
        & (F.col("rows") >= OWN_SERIES_SHARE * F.zeroifnull("its_rows"))
    )
    merged_totals = (
        totals.join(suggestions, "location", "left")
        .withColumn("meant", F.when(~is_separate_series, F.col("suggestion")))
        .groupBy(F.coalesce("meant", "location").alias("location"))
        .agg(
            F.sum("cases").alias("total_cases"),
            total_where(F.col("meant").isNotNull(), "cases").alias("recovered_cases"),
            F.min(F.when(is_separate_series, F.col("suggestion"))).alias("resembles"),
        )
    )
    return (
        with_population(merged_totals, register, "left")
        .filter(F.isnotnull("population") | F.isnotnull("resembles"))
        .withColumn("cases_per_million", per_million("total_cases"))
        .select(
            "location",
            "total_cases",
            "recovered_cases",
            "cases_per_million",
            "resembles",
        )
    )


def alias_groups(reports: DataFrame, register: DataFrame) -> DataFrame:
    """Group register locations that are transitively connected by shared source names.

    Returns each location with its group's lexicographically smallest name, size and total cases.
    """
    source_col = "countries_and_territories"
    entries = (
        drop_nulls(register, "location", source_col)
        .select("location", source_col)
        .distinct()
    )
    # Link each location to one hub per source name to avoid generating all pairwise edges.
    edges = with_group_aggregates(
        entries, [source_col], "location", hub=(F.min, "location")
    )
    components = connected_components(edges.select("location", "hub"))
    members = materialize(
        drop_nulls(register, "location")
        .select("location")
        .distinct()
        .join(components.withColumnRenamed("node", "location"), "location", "left")
        .join(sum_by_location(reports, "new_cases", "cases"), "location", "left")
        .select("location", F.coalesce("root", "location").alias("group_name"), "cases")
    )
    groups = with_group_aggregates(
        members,
        ["group_name"],
        spread_by="location",
        group_size=(F.sum, F.lit(1)),
        group_cases=(F.sum, F.zeroifnull("cases")),
    )
    return groups.select("location", "group_name", "group_size", "group_cases")


def _normalized_location() -> Column:
    return F.trim(F.translate("location", ascii_uppercase + "_", ascii_lowercase + " "))
