"""Exact substring deduplication of a corpus using a distributed suffix array.

Shuffling all suffixes would move the corpus once per byte of the window. Instead, each window
selects a content-defined anchor, and the array holds only the suffixes at anchors, each limited to
the windows that selected it. Equal windows yield matching suffixes, so the result is exact.

1. Anchors are counted by hash. A unique anchor cannot be part of a repeat, so its suffix is not
   shuffled.
2. Suffixes are range-partitioned by their leading bytes using sampled splitters. Ties are broken by
   position, so even a passage that makes up a third of the corpus is distributed evenly.
3. Each bucket is sorted with multikey quicksort and matched.
4. Suffixes that could match across a partition boundary are truncated to their common prefix with
   it and deduplicated. They go through steps 2 and 3 again mirrored, which distributes the suffixes
   of a frequent passage by the preceding text. This repeats until they fit in one bucket. If they
   stop shrinking first, they are hash-partitioned by anchor, which also co-locates all matches.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from epiledger.llm.arrays import (
    unflatten_strings,
    flatten_strings,
    sizes_to_offsets,
    take_spans,
    rebatch_by_text_size,
)
from epiledger.llm.documents import select_id_and_text, deduplicate_by_key
from epiledger.llm.suffix_sort import (
    ByteStrings,
    anchor_length,
    find_anchors,
    match_suffixes,
)
from epiledger.operators.skew import lookup_join
from epiledger.workspace import store

_TEXT_BATCH_BYTES = 8 * 1024**2
_PARENT_INDEX_SHIFT = 32

# A row is either a confirmed repeat, from `start` to `end`, or a suffix pending matching.
_MATCHES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "position": pa.int64(),
        "ahead": pa.binary(),
        "behind": pa.binary(),
    }
)
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"


def remove_repeats(
    docs: DataFrame, window: int = 200, bucket_bytes: int = 32 * 1024**2
) -> DataFrame:
    """Remove every substring of `window` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never span documents, and are detected on the original input. For each document, returns
    `doc_id`, `n_bytes`, the maximal removed `spans` in order, and the remaining bytes in `kept`,
    which is binary because a span can split a character. Each task sorts about `bucket_bytes` of
    suffixes.

    Null texts are treated as empty, and long texts are not truncated. Null and duplicate ids are
    handled by `deduplicate_by_key`, other columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("the window must have at least one byte")
    texts = deduplicate_by_key(select_id_and_text(docs))
    repeats = _collect_spans_by_document(
        _find_repeated_spans(texts, window, bucket_bytes)
    )
    return texts.join(repeats, "doc_id", "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _find_repeated_spans(texts: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the repeated bytes."""
    schema = from_arrow_schema(_MATCHES_SCHEMA)
    regions = _regions_with_shared_anchors(texts, window)
    suffixes = texts.join(_collect_spans_by_document(regions), "doc_id").mapInArrow(
        partial(_extract_suffixes, window=window), schema
    )
    round_bytes = [regions.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0]
    round_results = []
    while True:
        min_buckets = (
            1 if round_results else texts.sparkSession.sparkContext.defaultParallelism
        )
        num_buckets = max(min_buckets, math.ceil(round_bytes[-1] / bucket_bytes))
        stalled = len(round_bytes) > 2 and 2 * round_bytes[-1] > round_bytes[-3]
        if num_buckets == 1:
            partitioned = suffixes.coalesce(1)
        elif stalled:
            partitioned = suffixes.repartition(
                num_buckets, F.substring("ahead", 1, anchor_length(window))
            )
        else:
            partitioned = suffixes.repartitionByRange(
                num_buckets, "ahead", "behind", "doc_id", "position"
            )
        kernel = partial(
            _match_bucket, window=window, mirrored=len(round_results) % 2 == 1
        )
        round_results.append(
            store(partitioned.mapInArrow(kernel, schema), "suffix-matches")
        )
        if num_buckets == 1 or stalled:
            return reduce(DataFrame.union, round_results).where(
                F.col("start").isNotNull()
            )
        suffixes = _mirror_open_suffixes(round_results[-1], window)
        round_bytes.append(
            suffixes.agg(F.sum(F.length("ahead") + F.length("behind"))).first()[0] or 0
        )


def _regions_with_shared_anchors(texts: DataFrame, window: int) -> DataFrame:
    schema = "doc_id bigint, hash bigint, start bigint, end bigint, copies bigint"
    anchors = store(
        texts.mapInArrow(partial(_anchor_hashes, window=window), schema), "anchors"
    )
    counts = anchors.groupBy("hash").agg(F.sum("copies").alias("copies"))
    shared_hashes = counts.where(F.col("copies") > 1).select("hash")
    regions = lookup_join(anchors.drop("copies"), shared_hashes, ["hash"], "left_semi")
    return store(regions.drop("hash"), "regions")


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )


def _mirror_open_suffixes(matches: DataFrame, window: int) -> DataFrame:
    """Return the pending suffixes with the bytes before and after each anchor swapped."""
    anchor_bytes = anchor_length(window)
    ahead = F.col("ahead")
    return matches.where(ahead.isNotNull()).withColumns(
        {
            "ahead": F.concat(ahead.substr(1, anchor_bytes), "behind"),
            "behind": ahead.substr(anchor_bytes + 1, window),
        }
    )


def _anchor_hashes(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield anchor hashes, merging a document's nearby duplicates (as in periodic text)."""
    for batch in rebatch_by_text_size(batches, _TEXT_BATCH_BYTES):
        data, offsets = flatten_strings(batch["text"])
        for anchors in find_anchors(data, offsets, window):
            table = pa.table(
                {
                    "doc_id": batch["doc_id"].take(anchors.owner),
                    "hash": anchors.hash.view(np.int64),
                    "start": anchors.start - offsets[anchors.owner],
                    "end": anchors.end - offsets[anchors.owner],
                }
            )
            merged = table.group_by(["doc_id", "hash"], use_threads=False).aggregate(
                [("start", "min"), ("end", "max"), ([], "count_all")]
            )
            yield from merged.rename_columns(
                [*table.column_names, "copies"]
            ).to_batches()


def _extract_suffixes(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the regions' suffixes, deduplicating nearby copies and emitting them as repeats."""
    for batch in rebatch_by_text_size(batches, _TEXT_BATCH_BYTES):
        text, text_offsets = flatten_strings(batch["text"])
        doc_index, start, end = _merge_span_lists(batch["spans"])
        regions = take_spans(
            text, text_offsets[doc_index] + start, text_offsets[doc_index] + end
        )
        data, offsets = flatten_strings(regions)
        doc_ids = batch["doc_id"].to_numpy()[doc_index]
        doc_shift = start - offsets[:-1]
        for anchors in find_anchors(data, offsets, window):
            codes = (
                take_spans(data, anchors.start, anchors.end)
                .dictionary_encode()
                .indices.to_numpy()
            )
            _, first_indices, counts = np.unique(
                codes, return_index=True, return_counts=True
            )
            is_duplicate = counts[codes] > 1
            region, span_start, span_end = _merge_spans(
                anchors.owner[is_duplicate],
                anchors.start[is_duplicate],
                anchors.end[is_duplicate],
            )
            repeats = _build_matches_batch(
                doc_id=doc_ids[region],
                start=span_start + doc_shift[region],
                end=span_end + doc_shift[region],
            )
            region = anchors.owner[first_indices]
            position = anchors.position[first_indices]
            suffixes = _build_matches_batch(
                doc_id=doc_ids[region],
                position=position + doc_shift[region],
                ahead=take_spans(data, position, anchors.end[first_indices]),
                behind=pc.binary_reverse(
                    take_spans(data, anchors.start[first_indices], position)
                ),
            )
            yield pa.concat_batches([repeats, suffixes])


def _match_bucket(
    batches: Iterable[pa.RecordBatch], window: int, mirrored: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the repeats within a bucket, and the suffixes that may also match in other buckets."""
    pending_batches = []
    for batch in batches:
        yield batch.filter(batch["ahead"].is_null())
        pending_batches.append(batch.filter(batch["ahead"].is_valid()))
    if not any(map(len, pending_batches)):
        return
    rows = pa.concat_batches(pending_batches)
    pending_batches.clear()
    doc_ids = rows["doc_id"].to_numpy()
    positions = rows["position"].to_numpy()
    ahead = ByteStrings(rows["ahead"])
    behind = ByteStrings(rows["behind"])
    backward, forward, boundary_lcp = match_suffixes(ahead, behind, window)

    matched = forward > 0
    if mirrored:
        backward, forward = forward - anchor_length(window), backward + anchor_length(
            window
        )
    yield _build_matches_batch(
        doc_id=doc_ids[matched],
        start=(positions - backward)[matched],
        end=(positions + forward)[matched],
    )

    # Suffixes that are equal after truncation fully matched above, so they are safe to deduplicate.
    pending_indices = np.flatnonzero(boundary_lcp + behind.lengths >= window)
    starts = ahead.starts[pending_indices]
    key_columns = {
        "ahead": take_spans(ahead.data, starts, starts + boundary_lcp[pending_indices]),
        "behind": rows["behind"].take(pending_indices),
    }
    grouped = pa.table(key_columns | {"row": pending_indices}).group_by(
        list(key_columns), use_threads=False
    )
    distinct = grouped.aggregate([("row", "min")])
    first_indices = distinct["row_min"].to_numpy()
    key_columns = {name: distinct[name].combine_chunks() for name in key_columns}
    yield _build_matches_batch(
        doc_id=doc_ids[first_indices], position=positions[first_indices], **key_columns
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _TEXT_BATCH_BYTES):
        data, offsets = flatten_strings(batch["text"])
        doc_index, start, end = _merge_span_lists(batch["spans"])
        span_offsets = np.searchsorted(doc_index, np.arange(len(batch) + 1))
        gaps = np.append(0, offsets[doc_index] + end), np.append(
            offsets[doc_index] + start, len(data)
        )
        retained_bytes, _ = flatten_strings(take_spans(data, *gaps))
        retained_offsets = offsets - sizes_to_offsets(end - start)[span_offsets]
        spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
                "kept": unflatten_strings(retained_bytes, retained_offsets).cast(
                    pa.binary()
                ),
            }
        )


def _build_matches_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    nulls = pa.nulls(len(columns["doc_id"]))
    all_columns = {name: columns.get(name, nulls) for name in _MATCHES_SCHEMA.names}
    return pa.record_batch(all_columns).cast(_MATCHES_SCHEMA)


def _merge_span_lists(
    span_lists: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    start, end = (field.to_numpy() for field in span_lists.flatten().flatten())
    return _merge_spans(pc.list_parent_indices(span_lists).to_numpy(), start, end)


def _merge_spans(
    parent_index: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort each parent's spans and merge those that overlap or are adjacent."""
    start_keys, end_keys = (
        np.sort((parent_index << _PARENT_INDEX_SHIFT) + bound) for bound in (start, end)
    )
    is_gap = np.ones(len(start_keys) + 1, bool)
    is_gap[1:-1] = start_keys[1:] > end_keys[:-1]
    parent_index, start = np.divmod(start_keys[is_gap[:-1]], 1 << _PARENT_INDEX_SHIFT)
    return parent_index, start, end_keys[is_gap[1:]] % (1 << _PARENT_INDEX_SHIFT)
