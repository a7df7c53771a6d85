"""Detect duplicate deliveries of report files, regardless of line order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiledger.functions.measures import total_where
from epiledger.operators.filters import drop_nulls
from epiledger.operators.lines import parse_case_lines
from epiledger.operators.skew import lookup_join, with_group_aggregates
from epiledger.workspace import materialize


def find_resent_files(numbered_lines: DataFrame) -> DataFrame:
    """Return each file's `line_count`, the smallest ID in its duplicate group, and `is_copy` flag.

    Files are matched by the sum of their line hashes, which avoids shuffling text. Only matched
    files are then compared line by line to rule out hash collisions. On a collision, matching is
    retried with an additional hash.
    """
    num_hashes = 1
    files = _match_files_by_fingerprint(numbered_lines, num_hashes)
    while not _matches_are_exact(numbered_lines, files):
        num_hashes += 1
        files = _match_files_by_fingerprint(numbered_lines, num_hashes)
    is_copy = F.col("file_id") != F.col("original_file_id")
    return files.select(
        "file_id", "line_count", "original_file_id", is_copy.alias("is_copy")
    )


def total_cases_without_resends(numbered_lines: DataFrame) -> DataFrame:
    """Sum cases per location from original files, reporting duplicates under `resent_cases`."""
    files = find_resent_files(numbered_lines).select("file_id", "is_copy")
    case_rows = drop_nulls(
        parse_case_lines(lookup_join(numbered_lines, files, ["file_id"])), "new_cases"
    )
    return case_rows.groupBy("location").agg(
        total_where(~F.col("is_copy"), "new_cases").alias("total_cases"),
        total_where(F.col("is_copy"), "new_cases").alias("resent_cases"),
    )


def _line_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "line_text")


def _match_files_by_fingerprint(
    numbered_lines: DataFrame, num_hashes: int
) -> DataFrame:
    hash_sums = [
        F.sum(_line_hash(seed).cast("decimal(20, 0)")) for seed in range(num_hashes)
    ]
    files = numbered_lines.groupBy("file_id").agg(
        F.count("*").alias("line_count"), F.array(*hash_sums).alias("fingerprint")
    )
    return materialize(
        with_group_aggregates(
            materialize(files),
            ["line_count", "fingerprint"],
            spread_by="file_id",
            original_file_id=(F.min, "file_id"),
            deliveries=(F.sum, F.lit(1)),
        )
    )


def _matches_are_exact(numbered_lines: DataFrame, files: DataFrame) -> bool:
    """Return whether each line occurs equally often in all files of its fingerprint group."""
    group_keys = ["original_file_id", "deliveries"]
    matched_files = files.filter(F.col("deliveries") > 1).select("file_id", *group_keys)
    return (
        lookup_join(numbered_lines, matched_files, ["file_id"])
        .groupBy(*group_keys, "line_text", "file_id")
        .agg(F.count("*").alias("times"))
        .groupBy(*group_keys, "line_text", "times")
        .count()
        .filter(F.col("count") != F.col("deliveries"))
        .isEmpty()
    )
