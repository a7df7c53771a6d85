"""Exact nearest-name matching within Levenshtein distance 2, without a cross join.

This uses symmetric deletion: two strings within two edits share a variant formed by deleting up
to two characters from each. Strings are joined on these variants, and only the candidate pairs
are compared. Two optimizations keep this linear even for long, similar names such as numbered
districts:

- Edits can be assumed to lie just after the common prefix and just before the common suffix, so
  deletions are limited to the few positions where a string branches from one on the other side.
- Reference strings that produce the same variant from the same deletion positions are equally
  good matches, so only the smallest name is kept as their representative.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiledger.operators.skew import lookup_join, shuffle_partitions
from epiledger.workspace import materialize

MAX_EDITS = 2

# String positions are 1-based; this sentinel means no deletion.
_NO_POSITION = 0


def fuzzy_match_names(queries: DataFrame, reference: DataFrame) -> DataFrame:
    """Add the `name` and edit `distance` of the nearest reference `text` to each query row.

    Ties are broken by the smallest name. Both columns are null if nothing is within two edits.
    """
    entries = reference.groupBy("text").agg(F.min("name").alias("name"))
    packed_queries = queries.select("text", F.struct("*").alias("row"))
    texts = entries.unionByName(packed_queries, allowMissingColumns=True)
    texts = materialize(texts.withColumn("id", F.monotonically_increasing_id()))
    variants = _deletion_variants(
        materialize(_with_branch_positions(texts.drop("row")))
    )
    query_variants = variants.filter(_is_query_row())
    # Most reference variants match no query, so prefilter by hash before shuffling any text.
    reference_variants = lookup_join(
        variants.filter(~_is_query_row()),
        query_variants.select("hash").distinct(),
        ["hash"],
        "left_semi",
    )
    representatives = (
        reference_variants.groupBy("variant", "first", "second")
        .agg(F.min(F.struct("name", "text")).alias("entry"))
        .groupBy("variant")
        .agg(F.collect_list("entry").alias("entries"))
    )
    distance = F.levenshtein("text", "entry.text", MAX_EDITS)
    best_matches = (
        lookup_join(query_variants, representatives, ["variant"])
        .select("id", "text", F.explode("entries").alias("entry"))
        .select("id", distance.alias("distance"), "entry.name")
        .filter(F.col("distance") >= 0)
        .groupBy("id")
        .agg(F.min(F.struct("distance", "name")).alias("best"))
    )
    joined = texts.filter(_is_query_row()).join(best_matches, "id", "left")
    return joined.select("row.*", "best.name", "best.distance")


def _is_query_row() -> Column:
    return F.col("name").isNull()


def _with_branch_positions(texts: DataFrame) -> DataFrame:
    """Add the positions where a string branches from others, read `forwards` and `backwards`."""
    is_forwards = F.col("is_forwards")
    prefix_len = F.col("shared")
    length = F.length("text")
    prefixes = (
        # Each string explodes into many rows, so input size is a poor guide to partition count.
        texts.repartition(shuffle_partitions(texts), "id")
        .withColumn("is_forwards", F.explode(F.lit([True, False])))
        .withColumn(
            "read", F.when(is_forwards, F.col("text")).otherwise(F.reverse("text"))
        )
        .withColumn("shared", F.explode(F.sequence(F.lit(0), length)))
        .withColumn("beginning", F.xxhash64(is_forwards, F.left("read", prefix_len)))
    )
    next_char_hash = F.xxhash64(F.substring("read", prefix_len + 1, 1))
    on_both_sides = F.bool_or(_is_query_row()) & F.bool_or(~_is_query_row())
    # Always treat the empty prefix as a branch so that every string keeps at least one row.
    is_branch = (on_both_sides & (F.min(next_char_hash) < F.max(next_char_hash))) | (
        F.min(prefix_len) == 0
    )
    branches = (
        prefixes.groupBy("beginning").agg(is_branch.alias("is_fork")).filter("is_fork")
    )
    # Keep the text on only one of its exploded rows to limit the size of a possible shuffle.
    positions = prefixes.select(
        "id",
        "beginning",
        F.when(is_forwards & (prefix_len == 0), F.struct("text", "name")).alias(
            "entry"
        ),
        F.when(is_forwards, prefix_len + 1).alias("forwards"),
        F.when(~is_forwards, length - prefix_len).alias("backwards"),
    )
    return (
        lookup_join(positions, branches.select("beginning"), ["beginning"], "left_semi")
        .groupBy("id")
        .agg(
            F.first("entry", ignorenulls=True).alias("entry"),
            *(
                F.collect_list(direction).alias(direction)
                for direction in ("forwards", "backwards")
            ),
        )
        .select("id", "entry.*", "forwards", "backwards")
    )


def _deletion_variants(texts: DataFrame) -> DataFrame:
    """Generate a `variant` for each pair of optional deletion positions, `first` before `second`.

    `second` is either a backward branch position or directly follows `first`, which covers two
    consecutive insertions.
    """
    first, second = F.col("first"), F.col("second")
    second_positions = F.array_union(
        "backwards", F.array(F.lit(_NO_POSITION), first + 1)
    )
    variant = _delete_char_at(_delete_char_at(F.col("text"), second), first)
    return (
        texts.withColumn("first", F.explode(F.array_append("forwards", _NO_POSITION)))
        .withColumn("second", F.explode(second_positions))
        .filter((second == _NO_POSITION) | (second > first))
        .select("id", "text", "name", "first", "second", variant.alias("variant"))
        .withColumn("hash", F.xxhash64("variant"))
    )


def _delete_char_at(text: Column, position: Column) -> Column:
    return F.when(position == _NO_POSITION, text).otherwise(
        F.overlay(text, F.lit(""), position, 1)
    )
