"""Near-duplicate detection using SimHash fingerprints and bit-sliced Hamming distance.

Fingerprints are deduplicated first, so exact copies are a single row in later stages. When the bits
are split into parts, two fingerprints within the radius differ in at most `radius` parts, so they
share a bucket for some combination of the remaining parts (Manku et al., "Detecting Near-Duplicates
for Web Crawling", 2007). No match is missed, regardless of input size.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiledger.llm.arrays import bounded_pairs
from epiledger.llm.documents import (
    select_id_and_text,
    limit_text_batches,
    deduplicate_by_key,
)
from epiledger.llm.tiles import link_within_tiles, shared_keys, with_tiles
from epiledger.operators.components import UnionFind, connected_components
from epiledger.operators.skew import lookup_join
from epiledger.workspace import store

BITS = 64
SEED = 42
_LANES = 64
_ALL_LANES = np.uint64(2**64 - 1)
_PLANES_PER_CHECK = 8
_COMPARISONS_PER_BATCH = 16_384
_SHINGLES_PER_BATCH = 65_535
_BLOCK_ROWS = 1024


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    block_rows: int = _BLOCK_ROWS,
) -> DataFrame:
    """Return `doc_id`, the 64-bit `fingerprint` and `component_id` for each document.

    Fingerprints are linked if their Hamming distance is at most `radius`, and `component_id` is the
    smallest `doc_id` in the connected component. Each task compares about two blocks of
    `block_rows` fingerprints at a time.

    Null texts and texts without words get fingerprint 0 and are linked like any other. Long texts
    are not truncated. Null and duplicate ids are handled by `deduplicate_by_key`, other columns are
    ignored, and empty input returns no rows.
    """
    texts = deduplicate_by_key(select_id_and_text(docs))
    doc_fingerprints, groups = _fingerprints_and_groups(
        texts, shingle_words, radius, block_rows
    )
    return lookup_join(doc_fingerprints, groups, ["fingerprint"], "left").select(
        "doc_id", "fingerprint", F.coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each `simhash_groups` group, with all its columns.

    The ids to drop are materialized so that Spark knows their size and can avoid shuffling the text
    when there are few of them.
    """
    docs = deduplicate_by_key(docs)
    doc_fingerprints, groups = _fingerprints_and_groups(
        docs, shingle_words, radius, _BLOCK_ROWS
    )
    duplicates = lookup_join(doc_fingerprints, groups, ["fingerprint"]).filter(
        F.col("doc_id") != F.col("root")
    )
    return docs.join(
        store(duplicates.select("doc_id"), "near-duplicates"), "doc_id", "left_anti"
    )


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's `doc_id` and `fingerprint`, the bitwise majority of its shingles' XXH64.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a
    shingle counts, and a text shorter than a shingle is treated as one shingle. Tied bits are 0.
    """

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            values = [_fingerprint(text.as_py(), shingle_words) for text in texts]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": np.array(values)}
            )

    limit_text_batches(docs.sparkSession)
    return select_id_and_text(docs).mapInArrow(
        fingerprint_batches, "doc_id bigint, fingerprint bigint"
    )


def choose_part_count(count: int, radius: int, block_rows: int) -> int:
    """Choose the part count that keeps buckets of `count` random fingerprints under half a block.

    At radius 4, this is 5 parts for up to 2 million fingerprints and 7 parts for 50 billion.
    """
    parts = radius + 1
    while (
        parts < BITS and count >> (BITS * (parts - radius) // parts) > block_rows // 2
    ):
        parts += 1
    return parts


def table_masks(parts: int, radius: int) -> list[int]:
    """Return bit masks such that fingerprints within the radius are equal under at least one."""
    part_masks = [
        sum(1 << bit for bit in range(part, BITS, parts)) for part in range(parts)
    ]
    masks = [sum(subset) for subset in combinations(part_masks, parts - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _fingerprints_and_groups(
    docs: DataFrame, shingle_words: int, radius: int, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return all `fingerprints`, and the `root` of each `fingerprint` in a multi-document group."""
    if shingle_words < 1 or not 0 <= radius < BITS:
        raise ValueError(
            f"shingles need a word, and the radius must be from 0 to {BITS - 1}"
        )
    doc_fingerprints = store(fingerprints(docs, shingle_words), "fingerprints")
    distinct = store(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("member"), F.count("*").alias("copies")
        ),
        "distinct-fingerprints",
    )
    parts = choose_part_count(distinct.count(), radius, block_rows)
    roots = connected_components(
        _find_near_duplicate_links(distinct.drop("copies"), parts, radius, block_rows)
    )
    groups = (
        distinct.join(roots.withColumnRenamed("node", "member"), "member", "left")
        .filter(F.col("root").isNotNull() | (F.col("copies") > 1))
        .select("fingerprint", F.coalesce("root", "member").alias("root"))
    )
    return doc_fingerprints, groups


def _fingerprint(text: bytes, shingle_words: int) -> np.int64:
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bit_counts += _unpack_bits(hashes[start : start + _SHINGLES_PER_BATCH]).sum(
            axis=0, dtype=np.uint16
        )
    return np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]


def _find_near_duplicate_links(
    members: DataFrame, parts: int, radius: int, block_rows: int
) -> DataFrame:
    """Return links that connect all members whose fingerprints are within the radius.

    A very large cluster of near-duplicates skews its buckets. If tiling would replicate its members
    more times than a finer split has masks, they are matched recursively under those wider masks.
    """
    entries = members.withColumn(
        "mask", F.explode(F.lit(table_masks(parts, radius)))
    ).select(
        *members.columns,
        F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("key"),
        F.lit(True).alias("indexed"),
    )
    buckets = store(shared_keys(entries, F.lit(1 / block_rows)), "fingerprint-buckets")
    finer_parts = parts + 2
    is_skewed = F.col("blocks") > math.comb(finer_parts, radius)
    tiled = with_tiles(entries, buckets.filter(~is_skewed))
    links = link_within_tiles(tiled, partial(_link_similar_fingerprints, radius=radius))
    skewed_keys = buckets.filter(is_skewed).select("key")
    if skewed_keys.isEmpty():
        return links
    skewed_members = (
        lookup_join(entries, skewed_keys, ["key"], "left_semi")
        .select(members.columns)
        .distinct()
    )
    return links.union(
        _find_near_duplicate_links(
            store(skewed_members, "crowd"), finer_parts, radius, block_rows
        )
    )


def _link_similar_fingerprints(rows: pa.RecordBatch, radius: int) -> UnionFind:
    """Link each fingerprint to later ones in its tile within the radius, comparing slabs of 64."""
    fingerprint_values = rows["fingerprint"].to_numpy().view(np.uint64)
    tiles = rows["tile"].to_numpy()
    first = np.arange(1, len(rows) + 1)
    last = np.searchsorted(tiles, tiles, "right") - 1
    slab_counts = np.where(first <= last, last // _LANES - first // _LANES + 1, 0)
    planes = _bit_planes(fingerprint_values)
    union_find = UnionFind(len(rows))
    for row, slab in bounded_pairs(
        first // _LANES, slab_counts, _COMPARISONS_PER_BATCH
    ):
        lanes = _lane_range_mask(first[row] - slab * _LANES, last[row] - slab * _LANES)
        matched, lanes = _within_radius(
            fingerprint_values[row], planes, slab, lanes, radius
        )
        hit, lane = np.nonzero(_unpack_bits(lanes))
        union_find.link(row[matched][hit], slab[matched][hit] * _LANES + lane)
    return union_find


def _bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: word `[b, s]` holds bit `b` of the 64 fingerprints in slab `s`."""
    transposed = np.ascontiguousarray(
        _unpack_bits(np.pad(values, (0, -len(values) % _LANES))).T
    )
    return np.packbits(transposed, axis=1, bitorder="little").view("<u8")


def _lane_range_mask(first_lane: np.ndarray, last_lane: np.ndarray) -> np.ndarray:
    lanes_below = np.maximum(first_lane, 0).astype(np.uint64)
    lanes_above = np.maximum(_LANES - 1 - last_lane, 0).astype(np.uint64)
    return (_ALL_LANES << lanes_below) & (_ALL_LANES >> lanes_above)


def _within_radius(
    queries: np.ndarray,
    planes: np.ndarray,
    slabs: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the query-slab comparisons with a match, and their matching lanes.

    Word `d` of `counter` holds binary digit `d` of 64 Hamming distances. The counters are biased to
    overflow when a distance exceeds the radius, which deactivates the lane. A comparison exits
    early once all its lanes are inactive.
    """
    num_digits = max(1, radius.bit_length())
    bias = 2**num_digits - 1 - radius
    counter = [lanes * np.uint64(bias >> digit & 1) for digit in range(num_digits)]
    indices = np.arange(len(queries))
    for plane in range(0, BITS, 2):
        diff_bits = (
            planes[bit][slabs] ^ _broadcast_bit(queries, bit)
            for bit in (plane, plane + 1)
        )
        counter[0], carry = _carry_save_add(counter[0], *diff_bits)
        for digit in range(1, num_digits):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        lanes = lanes & ~carry
        if (plane + 2) % _PLANES_PER_CHECK == 0:
            active = np.flatnonzero(lanes)
            indices, queries, slabs, lanes, *counter = (
                values[active] for values in (indices, queries, slabs, lanes, *counter)
            )
    return indices, lanes


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bits in every lane and return the sum and carry bits."""
    partial_sum = a ^ b
    return partial_sum ^ c, (a & b) | (partial_sum & c)


def _broadcast_bit(values: np.ndarray, bit: int) -> np.ndarray:
    return (values >> np.uint64(bit) & np.uint64(1)) * _ALL_LANES


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, BITS)
