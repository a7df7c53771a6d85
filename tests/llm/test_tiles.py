"""Test that tiles stay small under a hot key while still co-locating every candidate pair."""

import pytest
from pyspark.sql import functions as F

from epiledger.llm.tiles import shared_keys, with_tiles


@pytest.mark.parametrize(("indexed", "most_rows"), [(128, 128 * 7), (10, 200)])
def test_indexed_entries_share_a_tile_with_every_entry_of_same_key(
    spark, indexed, most_rows
):
    entries_df = spark.range(130).select(
        F.col("id").alias("member"),
        F.greatest(F.col("id") - 127, F.lit(0)).alias("key"),
        ((F.col("id") < indexed) | (F.col("id") > 127)).alias("indexed"),
    )
    tiled_df = with_tiles(entries_df, shared_keys(entries_df, F.lit(1 / 16)))
    tiles = [
        row[1]
        for row in tiled_df.groupBy("tile").agg(F.collect_list("member")).collect()
    ]
    assert max(map(len, tiles)) < 50 and sum(map(len, tiles)) <= most_rows
    colocated_pairs = {
        (a, b) for members in tiles for a in members for b in members if a < indexed
    }
    assert colocated_pairs == {(a, b) for a in range(indexed) for b in range(128)}
