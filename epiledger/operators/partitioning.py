"""Row-based partition sizing for stages that sort or collect each location's time series.

Spark sizes tasks by compressed shuffle bytes. Daily totals compress to a few bytes each, so one
task can receive millions of rows and buffer them again for every sort and aggregation in its stage.
Sizing by row count instead gives a larger input more tasks rather than larger ones.
"""

import math

from pyspark.sql import DataFrame

from epiledger.operators.skew import shuffle_partitions

ROWS_PER_TASK_SETTING = "spark.epiledger.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 500_000


def repartition_by_location(
    totals: DataFrame, reports: DataFrame, *extra_keys: str
) -> DataFrame:
    """Repartition `totals` by `location` and `extra_keys`, sized by the row count of `reports`.

    Downstream windows, aggregations and joins on these keys reuse this shuffle. `reports` is
    counted eagerly, which reads no column data for an unfiltered Parquet table.
    """
    spark = totals.sparkSession
    partition_keys = ["location", *extra_keys]
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK))
    )
    required = math.ceil(reports.count() / rows_per_task)
    configured = shuffle_partitions(totals)
    # Without an explicit count, Spark keeps one task per core, which is enough for small inputs.
    if required <= min(configured, spark.sparkContext.defaultParallelism):
        return totals.repartition(*partition_keys)
    # Joins reshuffle the side with fewer partitions, so use at least the configured count.
    return totals.repartition(max(required, configured), *partition_keys)
