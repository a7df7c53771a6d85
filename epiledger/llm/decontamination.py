"""Detect benchmark items in documents using size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity with a long document that contains it. Items are
therefore partitioned by size, following Zhu et al., "LSH Ensemble" (2016), and for each partition,
document signatures are computed over blocks as large as that partition's items. For an item with
`q` shingles and containment `t`, its MinHash under a permutation equals that of some block of `w`
shingles with probability at least `t * q / (q + w - 1)`, wherever its shingles occur. Each
partition derives its required number of signature matches from this bound. Candidates are then
verified by exact word comparison.

Documents are never shuffled. Items are sent to the executors in bounded-size shards, with one scan
per shard. Each shard's results are materialised before the next shard is indexed, so only one index
is in memory at a time.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import accumulate, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from epiledger.llm import arrays
from epiledger.llm.documents import (
    select_id_and_text,
    limit_text_batches,
    deduplicate_by_key,
    sanitised_text,
)
from epiledger.workspace import store

PERMUTATIONS = 64
# Maximum probability of missing an item whose containment is exactly at the threshold.
MAX_FALSE_NEGATIVE_RATE = 1e-6

# Multiplying by an odd number permutes the 32-bit hashes.
_MULTIPLIERS = (
    np.random.default_rng(0).integers(2**32, size=PERMUTATIONS, dtype=np.uint32) | 1
)
_MAX_FILTER_BITS = 23
_TEXT_BATCH_BYTES = 1024**2
_LEAKS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "item_id": pa.int64(), "containment": pa.float64()}
)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    shard_bytes: int = 64 * 1024**2,
) -> DataFrame:
    """Return `doc_id`, `item_id` and `containment` for each benchmark item found in a document.

    Containment is the fraction of the item's distinct shingles that occur anywhere in the document,
    and must be at least `threshold`. Words are case-insensitive runs of letters and digits. Each
    task holds an index of about `shard_bytes`.

    Texts that are null, empty or shorter than one shingle never match; long texts are searched in
    full. Null and duplicate ids in either table are handled by `deduplicate_by_key`, other columns
    are ignored, and an empty input produces no rows.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    limit_text_batches(docs.sparkSession)
    docs = deduplicate_by_key(select_id_and_text(docs))
    items = deduplicate_by_key(
        items.select(F.col("item_id").cast("bigint"), sanitised_text()), "item_id"
    )
    index_bytes = (
        items.agg(F.sum(F.octet_length("text") + 8 * PERMUTATIONS)).first()[0] or 1
    )
    num_shards = math.ceil(index_bytes / shard_bytes)

    def find_shard_leaks(shard: int) -> DataFrame:
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id"), num_shards) == shard
        ).toArrow()
        index = _ItemIndex(shard_items, shingle_words, threshold)
        leaks = docs.mapInArrow(
            lambda batches: index.search(batches), from_arrow_schema(_LEAKS_SCHEMA)
        )
        return store(leaks, "leaks")

    return reduce(DataFrame.union, map(find_shard_leaks, range(num_shards)))


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Summarise leaks per `doc_id`: `contaminated`, maximum `containment` (or 0) and `item_ids`."""
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        F.max("containment").alias("containment"),
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
    )
    return (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(leaks_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            F.col("containment").isNotNull().alias("contaminated"),
            F.coalesce("containment", F.lit(0.0)).alias("containment"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options: float) -> DataFrame:
    """Drop documents in which `find_leaks` detects a benchmark item, preserving all columns."""
    docs = deduplicate_by_key(docs)
    return docs.join(
        find_leaks(docs, items, **options).select("doc_id"), "doc_id", "left_anti"
    )


class _ItemIndex:
    """Index of one benchmark shard, partitioned by item size rounded up to a power of two."""

    def __init__(self, items: pa.Table, shingle_words: int, threshold: float):
        self._shingle_words = shingle_words
        self._threshold = threshold
        self._ids = items["item_id"].to_numpy()
        self._words = arrays.normalise_text(items["text"].combine_chunks())
        shingles, offsets = _shingle_hashes(self._words, shingle_words)
        item_idx = np.repeat(np.arange(len(items)), np.diff(offsets))
        indexed, sizes = np.unique(
            np.unique(item_idx << 32 | shingles) >> 32, return_counts=True
        )
        signatures = np.array(
            [
                np.minimum.reduceat(shingles * factor, offsets[indexed])
                for factor in _MULTIPLIERS
            ]
        )
        size_buckets = np.ceil(np.log2(sizes))
        self._partitions = [
            _Partition(indexed[mask], sizes[mask], signatures[:, mask], threshold)
            for mask in (size_buckets == bucket for bucket in np.unique(size_buckets))
        ]

    def search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches, _TEXT_BATCH_BYTES):
            words = arrays.normalise_text(batch["text"])
            hashed = _shingle_hashes(words, self._shingle_words)
            candidates = sorted(
                pair for part in self._partitions for pair in part.probe(*hashed)
            )
            leaks = [
                (batch["doc_id"][doc_idx].as_py(), *leak)
                for doc_idx, pairs in groupby(candidates, key=lambda pair: pair[0])
                for leak in self._verified(words[doc_idx], [item for _, item in pairs])
            ]
            if leaks:
                yield pa.record_batch(
                    list(map(list, zip(*leaks))), schema=_LEAKS_SCHEMA
                )

    def _verified(
        self, text: pa.Scalar, items: list[int]
    ) -> Iterator[tuple[int, float]]:
        """Yield the id and exact containment of each item that meets the threshold in `text`."""
        item_shingles = [set(self._shingles(self._words[item])) for item in items]
        matched_shingles = (
            set().union(*item_shingles).intersection(self._shingles(text))
        )
        for item, shingles in zip(items, item_shingles):
            containment = len(shingles & matched_shingles) / len(shingles)
            if containment >= self._threshold:
                yield self._ids[item], containment

    def _shingles(self, text: pa.Scalar) -> Iterator[tuple[bytes, ...]]:
        words = text.as_py().split()
        return zip(*(islice(words, i, None) for i in range(self._shingle_words)))


class _Partition:
    """MinHash signatures of items whose sizes are within a factor of two."""

    def __init__(
        self,
        items: np.ndarray,
        sizes: np.ndarray,
        signatures: np.ndarray,
        threshold: float,
    ):
        self._width = int(sizes.max())
        match_prob = threshold * sizes.min() / (sizes.min() + self._width - 1)
        self._agreements = _required_signature_matches(match_prob)
        order = np.argsort(signatures, axis=1)
        self._minima = np.take_along_axis(signatures, order, axis=1)
        self._items = items.astype(np.int32)[order]
        # Prefilter on the low bits of each MinHash so that nearly all blocks skip the binary search.
        self._low_bits = (
            2 ** min(signatures.size.bit_length() + 7, _MAX_FILTER_BITS) - 1
        )
        self._occurs = np.zeros(self._low_bits + 1, bool)
        self._occurs[signatures & self._low_bits] = True

    def probe(self, shingles: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int]]:
        """Return candidate (text index, item index) pairs with enough signature matches."""
        if not len(shingles):
            return []
        padded = np.pad(shingles, (0, -len(shingles) % self._width), "edge")
        blocks = padded.reshape(-1, self._width).T.copy()
        matches = []
        for factor, item_hashes, items in zip(_MULTIPLIERS, self._minima, self._items):
            permuted = blocks * factor
            min_hashes = permuted.min(axis=0)
            block_idx = np.flatnonzero(self._occurs.take(min_hashes & self._low_bits))
            # A block can span several texts, so count a match for each text containing its minimum.
            block_offset, hit = np.nonzero(
                permuted[:, block_idx] == min_hashes[block_idx]
            )
            position = np.minimum(
                block_idx[hit] * self._width + block_offset, len(shingles) - 1
            )
            text = arrays.parent_indices(offsets, position)
            text, hashes = np.divmod(
                np.unique(text << 32 | min_hashes[block_idx[hit]]), 2**32
            )
            hashes = hashes.astype(np.uint32)
            starts = item_hashes.searchsorted(hashes)
            counts = item_hashes.searchsorted(hashes, "right") - starts
            matches.append(
                np.repeat(text, counts) << 32
                | items[arrays.concat_ranges(starts, counts)]
            )
        pairs, match_counts = np.unique(np.concatenate(matches), return_counts=True)
        return [
            divmod(pair, 2**32)
            for pair in pairs[match_counts >= self._agreements].tolist()
        ]


def _required_signature_matches(match_prob: float) -> int:
    """Return the highest match threshold that satisfies `MAX_FALSE_NEGATIVE_RATE`, at least 1."""
    binomial_cdf = accumulate(
        math.comb(PERMUTATIONS, k)
        * match_prob**k
        * (1 - match_prob) ** (PERMUTATIONS - k)
        for k in range(PERMUTATIONS)
    )
    return max(
        1, sum(miss_prob <= MAX_FALSE_NEGATIVE_RATE for miss_prob in binomial_cdf)
    )


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return 32-bit hashes of all shingles in space-delimited texts, and the per-text offsets.

    Each word is hashed from its length and its first and last eight bytes.
    """
    data, offsets = arrays.flatten_strings(texts)
    in_word = np.pad(data != ord(" "), 1)
    boundary = in_word[1:] != in_word[:-1]
    boundary[offsets] = True
    starts = np.flatnonzero(boundary & in_word[1:])
    ends = np.flatnonzero(boundary & in_word[:-1])

    windows = arrays.sliding_uint64(data)
    lengths = (ends - starts).astype(np.uint64)
    unused_bits = 8 * (8 - np.minimum(lengths, 8))
    head, tail = (
        windows[pos] >> unused_bits for pos in (starts, np.maximum(starts, ends - 8))
    )
    word_hashes = reduce(arrays.combine, (head, tail, lengths))

    word_offsets = starts.searchsorted(offsets)
    counts = np.maximum(np.diff(word_offsets) - shingle_words + 1, 0)
    num_shingles = max(len(word_hashes) - shingle_words + 1, 0)
    hashes = reduce(
        arrays.combine,
        (word_hashes[i : i + num_shingles] for i in range(shingle_words)),
    )
    valid_hashes = arrays.combine(
        hashes[arrays.concat_ranges(word_offsets[:-1], counts)], 0
    )
    return (valid_hashes >> 32).astype(np.uint32), arrays.sizes_to_offsets(counts)
