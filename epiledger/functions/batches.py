"""Arrow batch helpers for vectorizing UDFs across many series or groups."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_matrix(list_array: pa.Array) -> np.ndarray:
    """Copy equal-length numeric lists into a float64 matrix with one row per list."""
    return list_array.flatten().to_numpy().astype(float).reshape(len(list_array), -1)


def as_lists(values: pa.Array | np.ndarray, num_lists: int) -> pa.Array:
    """Split a flat array into `num_lists` equal-length lists."""
    offsets = pa.array(
        np.arange(num_lists + 1) * (len(values) // num_lists), pa.int32()
    )
    return pa.ListArray.from_arrays(offsets, values)


def is_group_start(keys: pa.Table) -> np.ndarray:
    """Return a mask marking the first row of each group. Keys must be sorted and non-null."""
    mask = np.zeros(len(keys), bool)
    mask[:1] = True
    for column in keys.columns:
        mask[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy()
    return mask
