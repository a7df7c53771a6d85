"""Represent batches of strings as flat arrays with offsets, so kernels can be vectorised."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

# 2^64 divided by the golden ratio: an odd multiplier with good bit mixing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WIDEST_COMPARISON = 256
_PUNCTUATION_AS_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of an array of non-null strings."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of `flatten_strings`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def take_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract possibly overlapping byte ranges as binary strings."""
    spans = pa.LargeListViewArray.from_arrays(starts, ends - starts, pa.array(data))
    return unflatten_strings(
        spans.flatten().to_numpy(), sizes_to_offsets(ends - starts)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert contiguous segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Map each position in a flat array to the index of the string that contains it."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def bounded_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices that each total less than `target_size`, excluding their last item."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def bounded_pairs(
    starts: np.ndarray, sizes: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each index with every value in its range, yielding about `batch_size` pairs at a time."""
    for chunk in bounded_slices(sizes, batch_size):
        indices = np.repeat(np.arange(chunk.start, chunk.stop), sizes[chunk])
        yield indices, concat_ranges(starts[chunk], sizes[chunk])


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about `target_bytes` bytes of `text`."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        yield from (batch[chunk] for chunk in bounded_slices(sizes, target_bytes))


def normalise_text(texts: pa.Array) -> pa.Array:
    """Lowercase UTF-8 text and replace everything except letters, marks and digits with spaces."""
    lowercased = pc.utf8_lower(texts)
    cleaned = pc.replace_substring_regex(
        lowercased, r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " "
    )
    data, offsets = flatten_strings(cleaned)
    normalised = data.tobytes().translate(_PUNCTUATION_AS_SPACE)
    return unflatten_strings(np.frombuffer(normalised, np.uint8), offsets)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a big-endian uint64 at every byte offset, including the end, with zero padding."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))


def combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Compute a 64-bit hash of ordered pairs. Combine the result with 0 to mix `second` as well."""
    mixed = first * _MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    return mixed


class Symbols:
    """A flat array of bytes or code points that supports vectorised substring comparison."""

    def __init__(self, data: np.ndarray):
        self._padded = np.pad(data, _WIDEST_COMPARISON)

    def windows(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a row of `width` symbols (at most 256) per start, zero-padded beyond either end."""
        return sliding_window_view(self._padded, width)[starts + _WIDEST_COMPARISON]

    def common_length(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix length for each pair of positions, capped at `limit`."""
        lengths = np.zeros(len(left), np.int64)
        active, width = np.flatnonzero(limit > 0), 16
        while len(active):
            offsets = lengths[active]
            mismatches = self.windows(left[active] + offsets, width) != self.windows(
                right[active] + offsets, width
            )
            has_mismatch = mismatches.any(axis=1)
            lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
            active = active[~has_mismatch & (offsets + width < limit[active])]
            width = min(2 * width, _WIDEST_COMPARISON)
        return np.minimum(lengths, limit)
