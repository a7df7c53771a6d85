"""Detect report files mostly contained in another file, such as truncated or extended deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiledger.functions.parsing import first_field
from epiledger.ingest.resends import find_resent_files
from epiledger.operators.lines import DAILY_HEADER
from epiledger.operators.skew import lookup_join
from epiledger.workspace import materialize, store


def find_covered_files(
    numbered_lines: DataFrame, min_overlap_percent: int = 90
) -> DataFrame:
    """Return each file's `content_lines` count and the other file containing the most of them.

    A file's content is its distinct non-empty, non-header lines. Ties for `covering_file_id` go to
    the smallest ID; it and `shared_lines` are null if no file reaches `min_overlap_percent`. Files
    with identical content are deduplicated before the search.
    """
    line = F.col("line_text")
    content = store(
        numbered_lines.filter((line != "") & (first_field(line) != DAILY_HEADER))
        .select("file_id", "line_text")
        .distinct(),
        "file-contents",
    )
    files = find_resent_files(content)
    originals = files.filter(~F.col("is_copy")).select("file_id", "line_count")
    overlaps = _find_best_covers(
        lookup_join(content, originals, ["file_id"]), min_overlap_percent
    )

    # A copy is fully contained in its original, and an original in its first copy.
    first_copies = (
        files.filter("is_copy").groupBy("original_file_id").agg(F.min("file_id"))
    )
    candidates = overlaps.join(
        first_copies.toDF("original_file_id", "copy"), "original_file_id", "full"
    )
    duplicate_id = F.when(F.col("is_copy"), F.col("original_file_id")).otherwise(
        F.col("copy")
    )
    exact_match = F.struct(
        F.lit(0).cast("bigint").alias("missing"), duplicate_id.alias("other")
    )
    best_match = F.least("cover", F.when(duplicate_id.isNotNull(), exact_match))
    files_with_candidates = lookup_join(files, candidates, ["original_file_id"], "left")
    return (
        numbered_lines.select("file_id")
        .distinct()
        .join(files_with_candidates, "file_id", "left")
        .select(
            "file_id",
            F.coalesce("line_count", F.lit(0)).alias("content_lines"),
            best_match["other"].alias("covering_file_id"),
            (F.col("line_count") - best_match["missing"]).alias("shared_lines"),
        )
    )


def _find_best_covers(content: DataFrame, min_overlap_percent: int) -> DataFrame:
    """Return the best `cover` per `original_file_id`: the `missing` line count and `other` file ID.

    Uses prefix filtering: a match missing at most k of a file's lines must contain one of any k + 1.
    Candidates are generated from each file's rarest lines to avoid joining on very common ones.
    """
    max_missing = F.floor(F.col("line_count") * (100 - min_overlap_percent) / 100)
    frequencies = (
        content.groupBy("line_text")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    shared_lines = materialize(lookup_join(content, frequencies, ["line_text"]))

    frequency_window = Window.partitionBy("file_id").orderBy(F.desc("holders"))
    prefix_frequencies = (
        shared_lines.groupBy("file_id", "line_count", "holders")
        .count()
        .withColumn(
            "rarer", F.col("line_count") - F.sum("count").over(frequency_window)
        )
        .filter(F.col("rarer") <= max_missing)
        .select("file_id", "holders")
    )
    other_lines = shared_lines.select(F.col("file_id").alias("other"), "line_text")
    candidate_pairs = materialize(
        lookup_join(
            shared_lines, prefix_frequencies, ["file_id", "holders"], "left_semi"
        )
        .join(other_lines, "line_text")
        .filter(F.col("other") != F.col("file_id"))
        .select("file_id", "other")
        .distinct()
    )
    return (
        shared_lines.join(candidate_pairs, "file_id")
        .join(other_lines, ["other", "line_text"], "left_semi")
        .groupBy("file_id", "line_count", "other")
        .agg((F.col("line_count") - F.count("*")).alias("missing"))
        .filter(F.col("missing") <= max_missing)
        .groupBy(F.col("file_id").alias("original_file_id"))
        .agg(F.min(F.struct("missing", "other")).alias("cover"))
    )
