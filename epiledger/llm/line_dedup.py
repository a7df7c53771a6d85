"""Corpus-wide removal of exact and near-duplicate lines.

Exact duplicates are first grouped by SHA-256 with map-side partial aggregation, so even a line that
makes up a third of the corpus is a single row downstream. `edit_join` then matches the distinct
lines. Each is shuffled as a position and a few hashes; text is fetched only for candidate matches.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiledger.llm.documents import (
    WORD,
    select_id_and_text,
    deduplicate_by_key,
    sanitised_text,
)
from epiledger.llm.edit_distance import MAX_EDITS
from epiledger.llm.edit_join import EditJoin, segment_keys
from epiledger.llm.expressions import let
from epiledger.operators.components import connected_components
from epiledger.workspace import store

_BLOCK_ROWS = 512


def dedup_lines(docs: DataFrame, edits: int = 3, min_chars: int = 32) -> DataFrame:
    """Remove duplicate lines, returning `doc_id`, `text`, `n_lines` and `n_removed` per document.

    Only the first line of each `line_classes` cluster is kept, ordered by `doc_id` and then line
    number, so duplicates within a document are also removed. Lines with no words are always kept.

    Null text stays null and has zero lines; empty text has one line. Long texts and lines are not
    truncated. Null and duplicate ids are handled by `deduplicate_by_key`, other columns are
    ignored, and empty input returns no rows.
    """
    cleaned = _with_cleaned_text(docs.select("doc_id", "text"), edits, min_chars)
    return cleaned.select("row.doc_id", "text", "n_lines", "n_removed")


def drop_repeated_lines(
    docs: DataFrame, edits: int = 3, min_chars: int = 32
) -> DataFrame:
    """Remove duplicate lines from `text` as in `dedup_lines`, preserving all other columns.

    Documents that had words before deduplication but have none afterwards are dropped.
    """
    cleaned = _with_cleaned_text(docs, edits, min_chars)
    retained = cleaned.filter((F.col("n_removed") == 0) | F.col("text").rlike(WORD))
    return retained.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def line_classes(
    docs: DataFrame, edits: int = 3, min_chars: int = 32, block_rows: int = _BLOCK_ROWS
) -> DataFrame:
    """Cluster the distinct lines that contain a word by edit distance.

    Returns each `line`, its `first` position, and `root`, the first position in its cluster. Lines
    are split on line feeds. A position is a struct of `doc_id`, which must be a unique key, and a
    zero-based `line_no`.

    Two lines match if both have at least `min_chars` characters and their Levenshtein distance is
    at most `edits`. Clusters are the connected components of these matches. Each task compares
    about two blocks of `block_rows` lines at a time.
    """
    clusters = _with_line(
        docs, _compute_line_classes(docs, edits, min_chars, block_rows)
    )
    return clusters.select("line", F.col("member").alias("first"), "root")


def _compute_line_classes(
    docs: DataFrame, edits: int, min_chars: int, block_rows: int
) -> DataFrame:
    """Return each distinct line's first position (`member`) and its cluster's `root`."""
    if not 0 <= edits <= MAX_EDITS or min_chars < 4 * (edits + 1):
        raise ValueError(
            f"edits must be 0 to {MAX_EDITS}, and min_chars 4 for each segment"
        )
    numbered_lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    lines = store(
        select_id_and_text(docs)
        .select("doc_id", numbered_lines)
        .filter(F.col("line").rlike(WORD))
        .withColumn("length", F.length("line"))
        .withColumn("keys", F.when(F.col("length") >= min_chars, segment_keys(edits)))
        .groupBy(F.unhex(F.sha2("line", 256)), "length")
        .agg(
            F.min(F.struct("doc_id", "line_no")).alias("member"),
            F.first("keys").alias("keys"),
        )
        .select("member", "length", "keys"),
        "lines",
    )
    edges = EditJoin(lines, partial(_with_line, docs), edits, block_rows).links()
    roots = connected_components(edges).withColumnRenamed("node", "member")
    return lines.join(roots, "member", "left").select(
        "member", F.coalesce("root", "member").alias("root")
    )


def _with_line(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Add the `line` at each `member` position and its `length`, splitting each document once."""
    positions_by_doc = places.groupBy(F.col("member.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct(*places.columns)).alias("places")
    )

    def attach_lines(lines: Column) -> Column:
        return F.transform(
            "places", lambda row: row.withField("line", lines[row["member"]["line_no"]])
        )

    joined = select_id_and_text(docs).join(positions_by_doc, "doc_id")
    with_lines = joined.select(F.inline(let(F.split("text", "\n"), attach_lines)))
    return with_lines.withColumn("length", F.length("line"))


def _with_cleaned_text(docs: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """Return each document as a `row` struct with its cleaned `text`, `n_lines` and `n_removed`."""
    docs = deduplicate_by_key(docs)
    first_occurrences = (
        _compute_line_classes(docs, edits, min_chars, _BLOCK_ROWS)
        .filter(F.col("member") == F.col("root"))
        .groupBy(F.col("member.doc_id").alias("doc_id"))
        .agg(F.collect_list("member.line_no").alias("firsts"))
    )

    def get_retained_indices(lines: Column) -> Column:
        wordless_indices = F.transform(
            lines, lambda line, index: F.when(~line.rlike(WORD), index)
        )
        return F.sort_array(
            F.concat(F.coalesce("firsts", F.array()), F.array_compact(wordless_indices))
        )

    def build_result(lines: Column, indices: Column) -> Column:
        n_lines, n_retained = (
            F.coalesce(F.array_size(arr), F.lit(0)) for arr in (lines, indices)
        )
        return F.struct(
            F.array_join(F.transform(indices, lambda index: lines[index]), "\n").alias(
                "text"
            ),
            n_lines.cast("bigint").alias("n_lines"),
            (n_lines - n_retained).cast("bigint").alias("n_removed"),
        )

    result = let(
        F.when(F.col("text").isNotNull(), F.split(sanitised_text(), "\n")),
        lambda lines: let(
            get_retained_indices(lines), lambda indices: build_result(lines, indices)
        ),
    )
    # Null out the text inside the struct to avoid shuffling it twice.
    row = F.struct("*").withField("text", F.lit(None).cast("string"))
    packed = docs.select("doc_id", "text", row.alias("row"))
    return packed.join(first_occurrences, "doc_id", "left").select(
        "row", F.inline(F.array(result))
    )
