"""Bin packing of documents into training sequences using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so bins are planned from a histogram of piece lengths.
The sizes of the histogram and the plan are bounded by the sequence length regardless of corpus
size, and one plan covers the whole corpus. Each piece is then assigned a slot by its rank among
pieces of the same length.
"""

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiledger.llm.arrays import sizes_to_offsets, concat_ranges, rebatch_by_text_size
from epiledger.llm.documents import (
    select_id_and_text,
    limit_text_batches,
    deduplicate_by_key,
)
from epiledger.llm.tokens import BatchEncoder
from epiledger.operators.ordering import ordered_scan
from epiledger.workspace import store

_TEXT_BATCH_BYTES = 2 * 1024**2
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids array<int>"
_SLOT_FIELDS = (
    "length",
    "first_rank",
    "pieces",
    "per_bin",
    "first_sequence",
    "first_offset",
)


def token_pieces(
    docs: DataFrame, tokenizer_path: str | Path, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into pieces of at most `capacity` tokens.

    Only documents that exceed `capacity` are split, and only their first piece may be short.
    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`,
    `ids_crc32` (checksum of the ids as little-endian 32-bit integers) and `ids`. Executors do not
    need access to the tokenizer file.

    Null or empty text produces the single token `end_id`. Null and duplicate document ids are
    handled by `deduplicate_by_key`, other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in rebatch_by_text_size(batches, _TEXT_BATCH_BYTES):
            encoder = encoder or BatchEncoder(tokenizer_json)
            ids, offsets = encoder.encode(batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], end_id)
            yield _split_into_pieces(
                batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, capacity
            )

    limit_text_batches(docs.sparkSession)
    return deduplicate_by_key(select_id_and_text(docs)).mapInArrow(
        tokenize_and_split, _PIECES_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece from `token_pieces` a `sequence_id` and an `offset` in that sequence.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Pieces of equal length
    are assigned in order of `doc_id` and `piece`, so the result does not depend on
    partitioning. Drop `ids` first if only the layout is needed.
    """
    pieces = store(pieces.drop("sequence_id", "offset"), "pieces")
    if not pieces.filter(~F.col("length").between(1, capacity)).isEmpty():
        raise ValueError(f"pieces must have from 1 to {capacity} tokens")
    counts = dict(pieces.groupBy("length").count().collect())
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_bins(counts, capacity))
    )

    key_cols = ["doc_id", "piece"]
    ranked = ordered_scan(
        pieces.select("length", *key_cols), ["length"], key_cols, {"rank": F.lit(1)}
    )
    slot_index = F.col("rank") - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", slot_index, F.col("per_bin")
    )
    offset = F.col("first_offset") + slot_index % F.col("per_bin") * F.col("length")
    layout = (
        ranked.join(F.broadcast(slots), "length")
        .filter((slot_index >= 0) & (slot_index < F.col("pieces")))
        .select(*key_cols, sequence_id.alias("sequence_id"), offset.alias("offset"))
    )
    return pieces.join(layout, key_cols)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Merge packed pieces into one row per `sequence_id`, with `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.flatten("pieces.ids").alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def plan_bins(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) and the number of bins that use it.

    Each bin starts with the longest remaining piece, following Fleszar and Hindi, "New heuristics
    for one-dimensional bin-packing" (2002). A pattern remains the best fit while enough pieces are
    available, so all of its bins are allocated at once. Afterwards, some length has too few pieces
    for another such bin and under half its previous count, so the plan size is bounded in terms of
    the capacity.
    """
    remaining = {
        length: counts[length]
        for length in sorted(counts, reverse=True)
        if counts[length]
    }
    while remaining:
        longest = next(iter(remaining))
        available = remaining | {longest: remaining[longest] - 1}
        pattern = Counter([longest, *best_subset_sum(available, capacity - longest)])
        n_bins = min(
            remaining[length] // per_bin for length, per_bin in pattern.items()
        )
        yield pattern, n_bins
        for length, per_bin in pattern.items():
            remaining[length] -= n_bins * per_bin
            if not remaining[length]:
                del remaining[length]


def best_subset_sum(counts: Mapping[int, int], max_sum: int) -> list[int]:
    """Select the available lengths with the largest sum up to `max_sum`, preferring earlier ones.

    `sums` is a bitset in which bit `s` is set if a subset of the pieces seen so far sums to `s`.
    """
    sums, mask, steps = 1, (2 << max_sum) - 1, []
    for length, count in counts.items():
        if sums >> max_sum:
            break
        for _ in range(min(count, max_sum // length)):
            steps.append((length, sums))
            sums = (sums | sums << length) & mask
    selected, remaining = [], sums.bit_length() - 1
    for length, previous_sums in reversed(steps):
        if not previous_sums >> remaining & 1:
            selected.append(length)
            remaining -= length
    return selected[::-1]


def _build_slot_table(plan: Iterable[tuple[Counter, int]]) -> pa.Table:
    """Map piece rank ranges to sequence positions, with one row per pattern and length."""
    slots, assigned, sequence_id = [], Counter(), 0
    for pattern, n_bins in plan:
        offset = 0
        for length, per_bin in pattern.items():
            slots.append(
                (
                    length,
                    assigned[length] + 1,
                    n_bins * per_bin,
                    per_bin,
                    sequence_id,
                    offset,
                )
            )
            assigned[length] += n_bins * per_bin
            offset += per_bin * length
        sequence_id += n_bins
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_FIELDS)).T
    return pa.table(dict(zip(_SLOT_FIELDS, columns)))


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    end = (
        doc_lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    start = np.maximum(end - capacity, 0)
    offsets = sizes_to_offsets(end - start)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids_crc32": [zlib.crc32(ids[low:high]) for low, high in pairwise(offsets)],
            "ids": pa.ListArray.from_arrays(
                offsets.astype(np.int32), ids.view(np.int32)
            ),
        }
    )
