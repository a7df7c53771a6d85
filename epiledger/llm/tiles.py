"""Pairwise comparison of rows that share a key, with bounded task size regardless of key skew."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epiledger.operators.components import UnionFind
from epiledger.operators.skew import lookup_join


def shared_keys(entries: DataFrame, block_fraction: Column) -> DataFrame:
    """Return each `key` shared by an `indexed` entry and any other entry, with its block counts.

    Indexed entries occupy the first `indexed_blocks` of `blocks`; the other entries are probe-only.
    """
    indexed = F.col("indexed")
    probing = F.col("probing")
    blocks = F.when(indexed + probing > 1, F.ceil(indexed) + F.ceil(probing)).otherwise(
        1
    )
    return (
        entries.groupBy("key")
        .agg(
            F.count("*").alias("entries"),
            F.sum(F.when(indexed, block_fraction).otherwise(0)).alias("indexed"),
            F.sum(F.when(~indexed, block_fraction).otherwise(0)).alias("probing"),
        )
        .filter((F.col("entries") > 1) & (indexed > 0))
        .select("key", F.ceil(indexed).alias("indexed_blocks"), blocks.alias("blocks"))
    )


def with_tiles(entries: DataFrame, buckets: DataFrame) -> DataFrame:
    """Replace `key` with `tile`, so each indexed entry shares a tile with every entry of its key.

    `buckets` is a subset of the `shared_keys` output. A key's entries are hashed into blocks by
    `member`, and each pair of blocks with at least one indexed block forms a tile, so a tile holds
    at most two blocks. Tile ids are hashes; a collision only causes extra comparisons.
    """
    indexed, blocks, indexed_blocks = map(
        F.col, ("indexed", "blocks", "indexed_blocks")
    )
    member_hash = F.xxhash64("key", "member")
    block_id = F.when(
        indexed | (blocks == 1), F.pmod(member_hash, indexed_blocks)
    ).otherwise(indexed_blocks + F.pmod(member_hash, blocks - indexed_blocks))
    num_paired_blocks = F.when(indexed, blocks).otherwise(indexed_blocks)
    return (
        lookup_join(entries, buckets, ["key"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)))
        # Skip self-pairs: a block is already compared with itself in every tile it shares.
        .filter((F.col("other") != block_id) | (blocks == 1))
        .withColumn(
            "tile",
            F.xxhash64(
                "key", F.least(block_id, "other"), F.greatest(block_id, "other")
            ),
        )
        .drop(*buckets.columns, "other")
    )


def link_within_tiles(
    entries: DataFrame,
    link_rows: Callable[[pa.RecordBatch], UnionFind],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return member pairs that span the connected components found by `link_rows`.

    `link_rows` receives a batch of complete tiles, sorted by `tile` and `order_by`, and links its
    rows. The result has fewer pairs than there are entries.
    """

    def generate_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_tile(batches):
            endpoints = [
                rows["member"].take(indices) for indices in link_rows(rows).stars()
            ]
            yield pa.record_batch(endpoints, names=["member", "partner"])

    member_type = entries.schema["member"].dataType
    schema = StructType().add("member", member_type).add("partner", member_type)
    sorted_entries = entries.repartition("tile").sortWithinPartitions("tile", *order_by)
    return sorted_entries.mapInArrow(generate_links, schema)


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch on tile boundaries, buffering each batch's last tile until the next batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        tiles = rows["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_tile_start:
            yield rows[:last_tile_start]
        buffered = [rows[last_tile_start:]]
    yield from buffered
