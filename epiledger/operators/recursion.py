"""Recurrences over time series, which window functions cannot express.

Each recurrence is vectorized across locations with NumPy, so the Python loop iterates over time
steps rather than rows.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiledger.operators.series import date_ordered_window

_STEP = "_step"


class SeriesBatch:
    """A batch of complete per-location series, each contiguous and sorted by date."""

    def __init__(self, table: pa.Table):
        self.rows = table.drop_columns(_STEP)
        self.starts = np.flatnonzero(table[_STEP].to_numpy() == 1)
        self.lengths = np.diff(self.starts, append=len(table))

    def __getitem__(self, column: str) -> np.ndarray:
        return self.rows[column].to_numpy()

    def in_step(self, first: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield series and row indices for each step from `first` on, skipping exhausted series."""
        for step in range(first, self.lengths.max()):
            active_series = np.flatnonzero(self.lengths > step)
            yield active_series, self.starts[active_series] + step


def map_series(
    daily: DataFrame, kernel: Callable[[SeriesBatch], pa.Table], schema: str
) -> DataFrame:
    """Apply `kernel` to batches of per-location daily series. Its output must match `schema`."""

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_series(batches):
            yield from kernel(SeriesBatch(table)).to_batches()

    # The window leaves each location's rows contiguous and sorted within one partition.
    return daily.withColumn(
        _STEP, F.row_number().over(date_ordered_window())
    ).mapInArrow(apply_kernel, schema)


def _rebatch_by_series(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Align batches to series boundaries by buffering the last series until the next batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        last_series_start = len(table) - table[_STEP][-1].as_py()
        if last_series_start:
            yield table[:last_series_start]
        buffered = table[last_series_start:].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)
