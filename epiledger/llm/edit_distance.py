"""Vectorised bounded edit distance checks for batches of string pairs."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epiledger.llm.arrays import Symbols, flatten_strings, sizes_to_offsets

# The band of 2 * edits + 1 diagonals must fit in a 32-bit word.
MAX_EDITS = 15
_COLUMNS_PER_CHECK = 16


class EditComparer:
    """Compares the strings in an array by Levenshtein distance over code points."""

    def __init__(self, strings: pa.Array):
        joined = flatten_strings(strings)[0].tobytes().decode()
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        self._lengths = pc.utf8_length(strings).to_numpy().astype(np.int64)
        offsets = sizes_to_offsets(self._lengths)
        self._starts = offsets[:-1]
        self._starts_from_end = len(code_points) - offsets[1:]
        self._forwards = Symbols(code_points)
        self._backwards = Symbols(code_points[::-1])

    def within(self, shorter: np.ndarray, longer: np.ndarray, edits: int) -> np.ndarray:
        """Return a mask of the index pairs whose edit distance is at most `edits`.

        Each `longer` string must have 0 to `edits` more code points than its `shorter` string.
        """
        length = self._lengths[shorter]
        starts = self._starts[shorter], self._starts[longer]
        prefix_len = self._forwards.common_length(*starts, length)
        suffix_len = self._backwards.common_length(
            self._starts_from_end[shorter],
            self._starts_from_end[longer],
            length - prefix_len,
        )
        distance = self._banded_distance(
            text=starts[0] + prefix_len,
            pattern=starts[1] + prefix_len,
            columns=length - prefix_len - suffix_len,
            surplus=self._lengths[longer] - length,
            edits=edits,
        )
        return distance <= edits

    def _banded_distance(
        self,
        text: np.ndarray,
        pattern: np.ndarray,
        columns: np.ndarray,
        surplus: np.ndarray,
        edits: int,
    ) -> np.ndarray:
        """Return each pair's exact distance if at most `edits`, otherwise a value above `edits`.

        Uses the diagonal form of Myers' bit-vector algorithm (Hyyrö, "A bit-vector algorithm
        for computing Levenshtein and Damerau edit distances", 2003). Bit `b` represents diagonal
        `b - edits`. Values along the diagonal ending in the last cell never decrease, so a pair
        exits early once they exceed the limit.
        """
        distance = surplus.copy()
        active = np.flatnonzero(columns > 0)
        v_neg = np.full(len(active), 2**edits - 1, np.uint32)
        v_pos = ~v_neg
        offset = 0
        while len(active):
            matches = self._match_bits(
                text[active] + offset, pattern[active] + offset, edits
            )
            diag_zeros = np.empty_like(matches)
            for column, match in enumerate(matches):
                diag_zero = diag_zeros[column] = (
                    (((match & v_pos) + v_pos) ^ v_pos) | match | v_neg
                )
                h_pos = v_neg | ~(diag_zero | v_pos)
                h_neg = diag_zero & v_pos
                shifted = diag_zero >> 1
                v_pos = h_neg | ~(shifted | h_pos)
                v_neg = shifted & h_pos
            increments = ~diag_zeros >> (edits + surplus[active]) & 1
            in_bounds = (
                offset + np.arange(_COLUMNS_PER_CHECK)[:, None] < columns[active]
            )
            distance[active] += (increments * in_bounds).sum(axis=0)
            offset += _COLUMNS_PER_CHECK
            is_active = (distance[active] <= edits) & (offset < columns[active])
            active = active[is_active]
            v_pos = v_pos[is_active]
            v_neg = v_neg[is_active]
        return distance

    def _match_bits(
        self, text: np.ndarray, pattern: np.ndarray, edits: int
    ) -> np.ndarray:
        """Return, per column and pair, a bitmask of the diagonals where pattern and text match."""
        symbols = self._forwards.windows(text, _COLUMNS_PER_CHECK).T.copy()
        band = self._forwards.windows(
            pattern - edits, _COLUMNS_PER_CHECK + 2 * edits
        ).T.copy()
        bits = np.zeros(symbols.shape, np.uint32)
        for bit in range(2 * edits + 1):
            bits |= (band[bit : bit + _COLUMNS_PER_CHECK] == symbols) * np.uint32(
                1 << bit
            )
        return bits
