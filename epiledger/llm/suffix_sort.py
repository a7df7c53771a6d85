"""Per-task routines for the suffix array job: selecting, sorting and matching suffixes."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from epiledger.llm.arrays import (
    Symbols,
    combine,
    sliding_uint64,
    flatten_strings,
    parent_indices,
)

_MAX_ANCHOR_BYTES = 32
_WINDOWS_PER_BATCH = 65_536
_POSITION_MASK = np.uint64(2**32 - 1)
_TOKEN_BYTES = 7


class Anchors(NamedTuple):
    """Each anchor's parent string index, position, span of the windows selecting it, and hash."""

    owner: np.ndarray
    position: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def anchor_length(window: int) -> int:
    """Return the largest power of two that is at most half the window, capped at 32."""
    return min(_MAX_ANCHOR_BYTES, 1 << max(0, window.bit_length() - 2))


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[Anchors]:
    """Find the anchor (minimizer) of each window of each string: its lowest-hash substring.

    Ties go to the leftmost substring, so equal windows always select the same relative offset.
    Positions are relative to the start of `data`. An anchor can be emitted twice with different
    windows; their spans overlap by less than a window, so they never match each other.
    """
    anchor_bytes = anchor_length(window)
    for batch_start in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        hashes = _substring_hashes(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + window - 1],
            anchor_bytes,
        )
        packed_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_minima(packed_keys, window - anchor_bytes + 1)
        changes = np.flatnonzero(minimizers[1:] != minimizers[:-1])
        first = np.append(0, changes + 1)
        last = np.append(changes, len(minimizers) - 1)
        position = (minimizers[first] & _POSITION_MASK).astype(np.int64)
        parent_index = parent_indices(offsets, batch_start + position)
        start = np.maximum(batch_start + first, offsets[parent_index])
        end = np.minimum(batch_start + last + window, offsets[parent_index + 1])
        has_full_window = end - start >= window
        if has_full_window.any():
            fields = parent_index, batch_start + position, start, end, hashes[position]
            yield Anchors(*(field[has_full_window] for field in fields))


class ByteStrings:
    """An array of byte strings with vectorized sorting and comparison."""

    def __init__(self, strings: pa.Array):
        self.data, offsets = flatten_strings(strings)
        self.starts = offsets[:-1]
        self.lengths = np.diff(offsets)
        self._symbols = Symbols(self.data)

    def common_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of indices."""
        limit = np.minimum(self.lengths[left], self.lengths[right])
        return self._symbols.common_length(self.starts[left], self.starts[right], limit)

    def multikey_quicksort(self) -> np.ndarray:
        """Return the indices that sort the strings in lexicographic byte order.

        Follows Bentley and Sedgewick, "Fast Algorithms for Sorting and Searching Strings" (1997):
        each partition is split three ways on one token of a pivot, and only the equal partition
        advances to the next token. All partitions at one recursion level are split together. A
        token is up to seven bytes followed by their count, so end of string sorts before any byte.
        """
        words = sliding_uint64(self.data)
        rng = np.random.default_rng(0)
        order = np.arange(len(self.starts))
        slots = order.copy()
        partition = np.zeros_like(order)
        depth = np.zeros_like(order)
        while len(slots):
            indices = order[slots]
            token_length = np.minimum(
                self.lengths[indices] - depth, _TOKEN_BYTES
            ).astype(np.uint64)
            unused_bits = 8 * (_TOKEN_BYTES - token_length)
            prefix = (
                words[self.starts[indices] + depth] >> 8 >> unused_bits << unused_bits
            )
            token = prefix << 8 | token_length

            partition_starts = np.flatnonzero(np.diff(partition, prepend=-1))
            sizes = np.diff(partition_starts, append=len(partition))
            pivot = np.repeat(token[partition_starts + rng.integers(sizes)], sizes)
            equals_pivot = token == pivot
            partition = (
                3 * np.repeat(partition_starts, sizes)
                + equals_pivot
                + 2 * (token > pivot)
            )
            permutation = np.argsort(partition, kind="stable")
            order[slots] = indices[permutation]

            exhausted = (equals_pivot & (token_length < _TOKEN_BYTES))[permutation]
            partition = partition[permutation]
            depth = (depth + _TOKEN_BYTES * equals_pivot)[permutation]
            is_boundary = np.diff(partition, prepend=-1, append=-1) != 0
            unsorted = ~exhausted & ~(is_boundary[:-1] & is_boundary[1:])
            slots = slots[unsorted]
            partition = partition[unsorted]
            depth = depth[unsorted]
        return order


class Matches(NamedTuple):
    """Each suffix's match lengths backward and forward from its anchor, both 0 if unmatched.

    `open_ahead` is an upper bound on its common prefix length with any suffix in another bucket.
    """

    back: np.ndarray
    forth: np.ndarray
    open_ahead: np.ndarray


def match_suffixes(ahead: ByteStrings, behind: ByteStrings, window: int) -> Matches:
    """Find every repeat of at least `window` bytes that covers the anchors of two suffixes.

    `ahead` holds the suffixes and `behind` the preceding bytes, reversed. Suffixes with a common
    prefix are adjacent in sorted order. Within such a group, the longest backward match is also
    adjacent when sorted by `behind`, which avoids an all-pairs comparison.
    """
    order = ahead.multikey_quicksort()
    lcp = ahead.common_length(order[:-1], order[1:])
    behind_rank = np.argsort(behind.multikey_quicksort())[order]
    behind_length = behind.lengths[order]
    backward, forward, boundary_lcp = np.zeros((3, len(order)), np.int64)

    for depth in np.unique(lcp[lcp >= anchor_length(window)]):
        group = np.cumsum(np.append(False, lcp < depth))
        is_branching = np.zeros(group[-1] + 1, bool)
        is_branching[group[1:][lcp == depth]] = True
        slots = np.flatnonzero(is_branching[group] & (behind_length + depth >= window))
        slots = slots[np.lexsort((behind_rank[slots], group[slots]))]
        same_group = group[slots[:-1]] == group[slots[1:]]
        pair = order[slots[:-1][same_group]], order[slots[1:][same_group]]
        behind_lcp = behind.common_length(*pair)
        is_repeat = behind_lcp + depth >= window
        for indices in (pair[0][is_repeat], pair[1][is_repeat]):
            forward[indices] = depth
            backward[indices] = np.maximum(backward[indices], behind_lcp[is_repeat])

    lcp_with_first = np.minimum.accumulate(np.append(ahead.lengths[order[0]], lcp))
    lcp_with_last = np.minimum.accumulate(
        np.append(lcp, ahead.lengths[order[-1]])[::-1]
    )[::-1]
    boundary_lcp[order] = np.maximum(lcp_with_first, lcp_with_last)
    return Matches(backward, forward, boundary_lcp)


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes, current_length = data.astype(np.uint64), 1
    while current_length < length:
        hashes = combine(
            hashes[:-current_length] + np.uint64(current_length),
            hashes[current_length:],
        )
        current_length *= 2
    return combine(hashes, 0)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
