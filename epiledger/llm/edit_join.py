"""Edit distance similarity join that links distinct lines with no false negatives.

Lines are partitioned into segments, following Li et al., "Pass-Join: A Partition-based Method for
Similarity Joins" (2011): with `edits + 1` segments, `edits` edits leave at least one intact and
near its original position. Each line is indexed by its segment hashes and probes the hashes of
substrings that could be segments of a match. Text is only sent to tiles where it has a candidate.

Lines generated from the same template create hot keys on its fixed part. Two steps reduce this
skew, and both preserve the invariant that any two similar lines not yet linked share a key under
which one of them is indexed.
"""

import json
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiledger.llm.arrays import bounded_pairs
from epiledger.llm.edit_distance import EditComparer
from epiledger.llm.tiles import link_within_tiles, shared_keys, with_tiles
from epiledger.operators.components import UnionFind, connected_components
from epiledger.operators.ordering import with_global_row_number
from epiledger.operators.skew import lookup_join, shuffle_partitions
from epiledger.workspace import store

_BLOCK_CHARS = 2_000_000
# Segment count multipliers, tried in order on lines with hot keys.
_REFINEMENT_FACTORS = (2, 4, 8, 16)
_PAIRS_PER_BATCH = 16_384
_ENTRY_COLUMNS = ["member", "length", "key", "indexed"]


def segment_keys(edits: int, fineness: int = 1) -> Column:
    """Return a row's index keys followed by its probe keys, computed from `line` and `length`.

    Lengths are bucketed by rounding down to their three leading bits. Each bucket has its own index
    and a fixed segment width, so a line need not probe every nearby length. Segments are aligned
    to the nearer end of the line.

    With `fineness=1`, only the longer line of a pair has to find the other, and some intact segment
    has no more edits than segments on either side of it, which bounds its shift. Finer
    segmentations are probed without these optimisations.
    """
    line = F.col("line")
    length = F.col("length")
    num_segments = fineness * (edits + 1)
    positions = [(segment, 0) for segment in range(num_segments)]
    for segment in range(num_segments):
        max_shift = edits if fineness > 1 else min(segment, edits - segment)
        positions += [
            (segment, shift) for shift in range(-max_shift, max_shift + 1) if shift
        ]

    def round_length(num_chars: Column) -> Column:
        low_bits = F.length(F.bin(num_chars)) - 3
        return num_chars - num_chars % F.call_function("shiftleft", F.lit(1), low_bits)

    def build_keys(bucket_len: Column) -> Column:
        def build_key(pos: Column) -> Column:
            segment = pos[0]
            shift = pos[1]
            width = (bucket_len / num_segments).cast("int")
            offset = F.when(2 * segment < num_segments, 0).otherwise(
                length - num_segments * width
            )
            text = line.substr(segment * width + offset + shift + 1, width)
            return F.xxhash64(bucket_len, F.lit(num_segments), segment, text)

        return F.transform(
            F.from_json(F.lit(json.dumps(positions)), "array<array<int>>"), build_key
        )

    length_deltas = sorted(range(-edits, (edits if fineness > 1 else 0) + 1), key=abs)
    length_buckets = F.array(*(round_length(length + delta) for delta in length_deltas))
    return F.array_distinct(
        F.flatten(F.transform(F.array_distinct(length_buckets), build_keys))
    )


class EditJoin:
    """Similarity join over a materialised table of `member`, `length` and `keys` (`segment_keys`).

    `with_line` adds `line` and `length` to rows that have a `member`. It is called at most twice.
    """

    def __init__(
        self,
        lines: DataFrame,
        with_line: Callable[[DataFrame], DataFrame],
        edits: int,
        block_rows: int,
    ):
        self._lines, self._with_line = lines, with_line
        self._edits, self._block_rows = edits, block_rows

    def links(self) -> DataFrame:
        """Return member pairs that connect all similar lines.

        Small intermediate results are materialised so only one large shuffle is on disk at a time.
        """
        entries = self._entries(self._lines, "keys", fineness=1)
        buckets = self._buckets(entries)
        neighbour_links = None
        if self._has_crowds(buckets, _REFINEMENT_FACTORS[0]):
            hot_entries, rest = self._split(entries, buckets, _REFINEMENT_FACTORS[0])
            # The set of lines with hot keys only shrinks, so every refinement can reuse these texts.
            texts = store(
                self._with_line(hot_entries.select("member").distinct()),
                "crowded-lines",
            )
            neighbour_links = self._links_between_neighbours(texts)
            entries = rest.union(
                _mark_linked_as_probe_only(hot_entries, neighbour_links)
            )
            buckets = self._buckets(entries)
            for fineness in _REFINEMENT_FACTORS:
                if not self._has_crowds(buckets, fineness):
                    break
                hot_entries, rest = self._split(entries, buckets, fineness)
                entries = rest.union(
                    self._indexed_by_rare_segments(hot_entries, texts, fineness)
                )
                buckets = self._buckets(entries)

        memberships = F.collect_list(F.struct("tile", "indexed")).alias("tiles")
        tiles = store(
            with_tiles(entries, buckets).groupBy("member").agg(memberships),
            "line-tiles",
        )
        links = self._verified(self._with_line(tiles).select("*", F.inline("tiles")))
        return links if neighbour_links is None else links.union(neighbour_links)

    def _entries(
        self, lines: DataFrame, keys: Column | str, fineness: int
    ) -> DataFrame:
        indexed = (F.col("place") < fineness * (self._edits + 1)).alias("indexed")
        exploded = lines.select(
            "member", "length", F.posexplode(keys).alias("place", "key")
        )
        return exploded.select("member", "length", "key", indexed)

    def _buckets(self, entries: DataFrame) -> DataFrame:
        size_fraction = F.least(F.col("length") / _BLOCK_CHARS, F.lit(0.5))
        block_fraction = F.greatest(F.lit(1 / self._block_rows), size_fraction)
        return store(shared_keys(entries, block_fraction), "line-buckets")

    def _is_crowded(self, fineness: int) -> Column:
        """Flag hot keys, whose tile replication factor exceeds the segment count at `fineness`."""
        return F.col("indexed_blocks") > fineness * (self._edits + 1)

    def _has_crowds(self, buckets: DataFrame, fineness: int) -> bool:
        return not buckets.filter(self._is_crowded(fineness)).isEmpty()

    def _split(
        self, entries: DataFrame, buckets: DataFrame, fineness: int
    ) -> tuple[DataFrame, DataFrame]:
        """Split entries into those with hot keys and the rest."""
        hot_keys = buckets.filter(self._is_crowded(fineness)).select("key", "blocks")
        joined = lookup_join(entries, hot_keys, ["key"], "left")
        hot = store(
            joined.filter(F.isnotnull("blocks")).select(_ENTRY_COLUMNS), "crowded-keys"
        )
        return hot, joined.filter(F.isnull("blocks")).select(_ENTRY_COLUMNS)

    def _links_between_neighbours(self, texts: DataFrame) -> DataFrame:
        """Link sorted lines within overlapping windows, connecting sequentially numbered lines."""
        window_id = F.floor(F.col("place") * 2 / self._block_rows)
        numbered = with_global_row_number(texts, ["line"], "place")
        tiled = numbered.withColumn(
            "tile", F.explode(F.array(window_id, window_id + 1))
        )
        return self._verified(tiled.withColumn("indexed", F.lit(True)))

    def _indexed_by_rare_segments(
        self, hot_entries: DataFrame, texts: DataFrame, fineness: int
    ) -> DataFrame:
        """Reindex lines by their rarest finer segments; any `edits + 1` segments are sufficient.

        A line with enough rare segments becomes probe-only on its hot keys, so it can still match
        lines that could not be reindexed.
        """
        texts = texts.join(hot_entries.select("member"), "member", "left_semi")
        repartitioned = texts.repartition(shuffle_partitions(hot_entries), "member")
        refined = self._entries(
            repartitioned, segment_keys(self._edits, fineness), fineness
        )
        refined = store(refined, "finer-keys")
        key_counts = (
            refined.groupBy("key")
            .agg(F.count("*").alias("holders"))
            .filter("holders > 1")
        )
        keys_by_frequency = F.sort_array(F.collect_list(F.struct("holders", "key")))[
            "key"
        ]
        rare_keys = (
            lookup_join(refined.filter("indexed"), key_counts, ["key"], "left")
            .filter(
                F.zeroifnull("holders")
                <= fineness * (self._edits + 1) * self._block_rows
            )
            .join(hot_entries.filter("indexed").select("member"), "member", "left_semi")
            .groupBy("member")
            .agg(F.slice(keys_by_frequency, 1, self._edits + 1).alias("chosen"))
            .filter(F.size("chosen") > self._edits)
        )
        indexed = F.coalesce(F.array_contains("chosen", F.col("key")), "indexed")
        combined = hot_entries.union(refined.withColumn("indexed", F.lit(False)))
        reindexed = combined.join(rare_keys, "member", "left").withColumn(
            "indexed", indexed
        )
        return store(reindexed.select(_ENTRY_COLUMNS), "thinned-keys")

    def _verified(self, tiled: DataFrame) -> DataFrame:
        rows = tiled.select("member", "line", "length", "tile", "indexed")
        link_fn = partial(_link_similar_lines, edits=self._edits)
        return store(
            link_within_tiles(rows, link_fn, order_by=["length"]), "line-links"
        )


def _mark_linked_as_probe_only(hot_entries: DataFrame, links: DataFrame) -> DataFrame:
    """Where most of a key's lines are in one connected component, index only those outside it."""
    components = connected_components(links).withColumnRenamed("node", "member")
    with_root = hot_entries.join(components, "member", "left")
    majority_components = (
        with_root.groupBy("key", "root")
        .count()
        .groupBy("key")
        .agg(
            F.max(F.struct("count", "root")).alias("largest"),
            F.sum("count").alias("all"),
        )
        .filter(
            F.isnotnull("largest.root") & (2 * F.col("largest.count") > F.col("all"))
        )
        .select("key", F.col("largest.root").alias("family"))
    )
    outside_majority = F.when(
        F.isnotnull("family"), ~F.col("root").eqNullSafe(F.col("family"))
    )
    joined = lookup_join(with_root, majority_components, ["key"], "left")
    reindexed = joined.withColumn("indexed", F.coalesce(outside_majority, "indexed"))
    return store(reindexed.select(_ENTRY_COLUMNS), "thinned-keys")


def _link_similar_lines(rows: pa.RecordBatch, edits: int) -> UnionFind:
    """Compare each line with later lines in its tile at most `edits` longer, and link matches."""
    tiles = rows["tile"].to_numpy()
    indexed = rows["indexed"].to_numpy(zero_copy_only=False)
    tile_and_length = (np.searchsorted(tiles, tiles) << 32) + rows["length"].to_numpy()
    next_idx = np.arange(1, len(rows) + 1)
    candidate_counts = (
        np.searchsorted(tile_and_length, tile_and_length + edits, "right") - next_idx
    )
    comparer = EditComparer(rows["line"])
    union_find = UnionFind(len(rows))
    for shorter, longer in bounded_pairs(next_idx, candidate_counts, _PAIRS_PER_BATCH):
        is_candidate = (indexed[shorter] | indexed[longer]) & union_find.apart(
            shorter, longer
        )
        shorter = shorter[is_candidate]
        longer = longer[is_candidate]
        is_match = comparer.within(shorter, longer, edits)
        union_find.link(shorter[is_match], longer[is_match])
    return union_find
