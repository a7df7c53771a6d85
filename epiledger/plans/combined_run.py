"""Publish all three reports from the typed tables in a single resumable run."""

import hashlib
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiledger.filesystem import SUCCESS_MARKER, StoredPath
from epiledger.functions.measures import per_million
from epiledger.operators.filters import drop_nulls
from epiledger.operators.population import with_population
from epiledger.sinks.folders import ensure_no_input_overlap, write_table
from epiledger.sinks.text import write_tab_report
from epiledger.sources.tables import DAILY_REPORTS, POPULATIONS
from epiledger.study import NON_COUNTRIES, STUDY_WINDOW, DateRange, parse_date_range

# Maps each report to the column that must be non-null for a location to appear in it.
_PRESENCE_COLUMN_BY_REPORT = {
    "total_cases": "total_cases",
    "total_deaths": "total_deaths",
    "cases_per_million": "population",
}


def publish_all_reports(
    spark: SparkSession,
    reports_path: str,
    register_path: str,
    include_world: bool,
    start: str,
    end: str,
    output: str,
) -> DataFrame:
    """Publish the three reports to separate subfolders and return them as one wide DataFrame.

    A single scan of the input populates the `figures` table, from which each text report is
    written as part files that are globally sorted in filename order. Each completed folder gets a
    success marker that fingerprints the run's arguments and inputs. A restart therefore writes
    only the missing outputs, while different arguments or changed inputs recompute everything.
    """
    death_range = parse_date_range(start, end)
    ensure_no_input_overlap(spark, output, reports_path, register_path)
    input_fingerprint = _fingerprint_files(spark, [reports_path, register_path])
    run = hashlib.sha256(
        repr((input_fingerprint, include_world, death_range)).encode()
    ).hexdigest()

    metrics = compute_report_metrics(
        DAILY_REPORTS.read_path(spark, reports_path),
        POPULATIONS.read_path(spark, register_path),
        include_world,
        death_range,
    )
    _write_once(spark, f"{output}/figures", run, partial(write_table, metrics))
    stored_metrics = spark.read.schema(metrics.schema).parquet(f"{output}/figures")
    for name, presence_column in _PRESENCE_COLUMN_BY_REPORT.items():
        report = drop_nulls(stored_metrics, presence_column).select("location", name)
        write = partial(write_tab_report, report, single_file=False)
        _write_once(spark, f"{output}/{name}", run, write)
    return stored_metrics.select("location", *_PRESENCE_COLUMN_BY_REPORT)


def compute_report_metrics(
    reports: DataFrame, register: DataFrame, include_world: bool, death_range: DateRange
) -> DataFrame:
    """Compute all three metrics for each location that appears in at least one report.

    `population` is non-null only for locations in the per-million report.
    """
    in_case_report = STUDY_WINDOW.contains("report_date")
    if not include_world:
        in_case_report &= ~F.col("location").isin(*NON_COUNTRIES)
    totals = (
        drop_nulls(reports, "location")
        .groupBy("location")
        .agg(
            F.sum(F.when(in_case_report, F.col("new_cases"))).alias("total_cases"),
            F.sum(
                F.when(death_range.contains("report_date"), F.col("new_deaths"))
            ).alias("total_deaths"),
            F.sum("new_cases").alias("all_cases"),
        )
    )
    metrics = with_population(totals, register, "left").select(
        "location",
        "total_cases",
        "total_deaths",
        per_million("all_cases").alias("cases_per_million"),
        F.when(F.col("all_cases").isNotNull(), F.col("population")).alias("population"),
    )
    return metrics.dropna(how="all", subset=list(_PRESENCE_COLUMN_BY_REPORT.values()))


def _fingerprint_files(spark: SparkSession, paths: list[str]) -> int | None:
    """Hash file metadata to detect added, removed or rewritten files without reading contents."""
    files = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    return files.agg(
        F.bit_xor(F.xxhash64("path", "modificationTime", "length"))
    ).first()[0]


def _write_once(
    spark: SparkSession, folder: str, run: str, write: Callable[[str], None]
) -> None:
    marker = StoredPath(spark, folder) / f"{SUCCESS_MARKER}-{run}"
    if not marker.exists():
        write(folder)
        marker.touch()
