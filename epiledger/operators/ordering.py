"""Row numbers, running sums and ranks over groups that are too large for one task.

A window function processes each group in a single task. These operators instead range-partition
rows into contiguous slices of the sort order. Each slice is processed independently and then
corrected with aggregates from the other slices. A slice shares at most one group with earlier
slices and one with later slices, so the corrections have at most two rows per slice and can be
broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiledger.workspace import materialize

_SLICE = "_slice"
_ROW = "_row"


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], out_col: str
) -> DataFrame:
    """Add a global 1-based row number. The result is sorted across and within partitions."""
    sliced = _assign_range_slices(df, order_by)
    sizes = sliced.groupBy(_SLICE).agg(
        F.count("*").alias("rows"), F.max(_ROW).alias("last_row")
    )
    cumulative_count = F.sum("rows").over(Window.orderBy(_SLICE))
    offsets = sizes.select(
        _SLICE, (cumulative_count - F.col("last_row")).alias("_shift")
    )
    return sliced.join(F.broadcast(offsets), _SLICE).select(
        *df.columns, (F.col(_ROW) + F.col("_shift")).alias(out_col)
    )


def ordered_scan(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    running_sums: Mapping[str, Column],
    next_values: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add inclusive running sums and next-row (lead) values within each group.

    A running sum of 1 gives the row number. Group keys and summed values must not be null.
    """
    next_values = next_values or {}
    sliced = _assign_range_slices(df, [*group_by, *order_by])
    slice_window = Window.partitionBy(_SLICE, *group_by).orderBy(_ROW)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return _with_cross_slice_values(
        sliced, sliced, group_by, running_sums, next_values
    ).select(
        *df.columns,
        *(
            (F.sum(value).over(running_window) + F.zeroifnull(name)).alias(name)
            for name, value in running_sums.items()
        ),
        *(
            F.when(F.lead(_ROW).over(slice_window).isNull(), F.col(name))
            .otherwise(F.lead(value).over(slice_window))
            .alias(name)
            for name, value in next_values.items()
        ),
    )


def with_descending_rank(
    df: DataFrame, group_by: Sequence[str], measure: str, salt_col: str, out_col: str
) -> DataFrame:
    """Add a descending rank: 1 plus the number of group rows with a greater, non-null `measure`.

    `salt_col` splits large ties across slices, so it should vary among tied rows.
    """
    sliced = _assign_range_slices(df, [*group_by, F.desc(measure), salt_col])
    counted = _with_cross_slice_values(
        sliced, sliced, group_by, {"_earlier": F.lit(1)}, {}
    )
    counted = _with_cross_slice_values(
        counted, sliced, [*group_by, measure], {"_tied": F.lit(1)}, {}
    )
    slice_window = Window.partitionBy(_SLICE, *group_by).orderBy(F.desc(measure))
    rank = (
        F.rank().over(slice_window) + F.zeroifnull("_earlier") - F.zeroifnull("_tied")
    )
    return counted.select(*df.columns, rank.alias(out_col))


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    out_col: str,
) -> DataFrame:
    """Keep the first `n` rows of each group, with a 1-based row number in `out_col`.

    For small `n`, Spark applies the limit before the shuffle, so a skewed group sends at most `n`
    rows per partition to its final task. Above Spark's threshold, rows are numbered in range slices
    instead. Group keys must not be null.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        group_window = Window.partitionBy(*group_by).orderBy(*order_by)
        numbered = df.withColumn(out_col, F.row_number().over(group_window))
    else:
        numbered = ordered_scan(df, group_by, order_by, {out_col: F.lit(1)})
    return numbered.filter(F.col(out_col) <= n).withColumn(
        out_col, F.col(out_col).cast("int")
    )


def _assign_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows and add a slice ID and a row ID that increases within each slice.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = {_SLICE: F.spark_partition_id(), _ROW: F.monotonically_increasing_id()}
    return materialize(ordered.withColumns(id_columns))


def _with_cross_slice_values(
    df: DataFrame,
    sliced: DataFrame,
    group_by: Sequence[str],
    prefix_sums: Mapping[str, Column],
    next_values: Mapping[str, Column],
) -> DataFrame:
    """Add each group's sums over earlier slices and first values in the next, or null if absent."""
    join_keys = [_SLICE, *group_by]
    partial_aggs = sliced.groupBy(join_keys).agg(
        *(F.sum(value).alias(name) for name, value in prefix_sums.items()),
        *(F.min_by(value, _ROW).alias(name) for name, value in next_values.items()),
    )
    group_window = Window.partitionBy(*group_by).orderBy(_SLICE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    corrections = partial_aggs.select(
        *join_keys,
        *(F.sum(name).over(preceding_window).alias(name) for name in prefix_sums),
        *(F.lead(name).over(group_window).alias(name) for name in next_values),
    ).dropna(how="all", subset=[*prefix_sums, *next_values])
    return df.join(F.broadcast(corrections), join_keys, "left")
