"""Skew-aware joins for data that cannot be pre-aggregated."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from epiledger.workspace import materialize

BROADCAST_LIMIT_SETTING = "spark.epiledger.broadcastLimitBytes"
ROWS_PER_SALT_SETTING = "spark.epiledger.rowsPerSalt"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024**2
_DEFAULT_ROWS_PER_SALT = 1_000_000

_SALT = "_salt"
# Salts are hash-partitioned, so several per task are needed to even out collisions.
_SALTS_PER_TASK = 8
# Enough samples to estimate the size of a key that fills one salt bucket to within about 3%.
_SAMPLES_PER_SALT = 1000
_HASH_ENTRY_BYTES = 40
_MAX_PUSHDOWN_VALUES = 100


def lookup_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with one row per key; `how` is inner, left or left_semi.

    The lookup's size is estimated first. A small lookup is broadcast, which avoids shuffling `df`.
    Otherwise, skewed keys are salted to spread their rows across tasks.
    """
    return _broadcast_or_salted_join(df, materialize(lookup), list(join_keys), how)


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `df` to `keys` on all columns of `keys`.

    If the first key column has few values, they are also pushed down to the scan, which can then
    skip most pages of files sorted by that column.
    """
    keys, leading_column = materialize(keys.distinct()), keys.columns[0]
    values = [
        value for (value,) in keys.select(leading_column).take(_MAX_PUSHDOWN_VALUES + 1)
    ]
    if len(values) <= _MAX_PUSHDOWN_VALUES:
        df = df.filter(F.col(leading_column).isin(values))
    return _broadcast_or_salted_join(df, keys, keys.columns, "left_semi").select(
        df.columns
    )


def with_group_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    spread_by: str,
    **aggregates: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group-level aggregates to every row without shuffling a whole group to one task.

    Each aggregate is `(function, column)`, where the function must be able to merge its own
    partial results, like `sum`, `min` and `max`. Groups are salted by a hash of `spread_by`, which
    should vary within a group, and only the partial aggregates are merged in a single task.
    Rows with a null group key are dropped.
    """
    salted_keys = [*group_by, _SALT]
    salted = df.withColumn(_SALT, F.pmod(F.xxhash64(spread_by), shuffle_partitions(df)))
    partial_aggs = salted.groupBy(salted_keys).agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregates.items())
    )
    group_window = Window.partitionBy(*group_by)
    group_aggs = partial_aggs.withColumns(
        {
            name: agg_fn(name).over(group_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted.join(group_aggs, salted_keys).drop(_SALT)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _broadcast_or_salted_join(
    df: DataFrame, lookup: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    broadcast_limit = _get_int_setting(
        df, BROADCAST_LIMIT_SETTING, _DEFAULT_BROADCAST_LIMIT
    )
    if _estimate_size_in_bytes(lookup) <= broadcast_limit:
        return df.join(F.broadcast(lookup), join_keys, how)
    return _salted_join(df, lookup, join_keys, how)


def _salted_join(
    df: DataFrame, lookup: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Join by salting the skewed keys in `df` and replicating their lookup rows for every salt."""
    skewed_keys = F.broadcast(materialize(_find_skewed_keys(df, join_keys)))

    def add_salt(side: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        condition = [
            F.col(f"side.{name}").eqNullSafe(F.col(f"frequent.{name}"))
            for name in join_keys
        ]
        joined = side.alias("side").join(
            skewed_keys.alias("frequent"), condition, "left"
        )
        return joined.select(
            "side.*", salt_fn(F.coalesce("_salts", F.lit(1))).alias(_SALT)
        )

    # The partition id spreads even duplicate rows and, unlike a random number, is stable on retry.
    row_hash = F.xxhash64(F.spark_partition_id(), F.struct("side.*"))
    salted = add_salt(df, lambda num_salts: F.pmod(row_hash, num_salts))
    replicated = add_salt(
        lookup, lambda num_salts: F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*join_keys, _SALT], how).drop(_SALT)


def _find_skewed_keys(df: DataFrame, join_keys: list[str]) -> DataFrame:
    """Return the skewed keys and the number of `_salts` each needs.

    Key counts are estimated from a sample, since exact counts would shuffle as many rows as the
    join. The estimate affects only partitioning, never the join result.
    """
    num_partitions = shuffle_partitions(df)
    rows_per_salt = _get_int_setting(df, ROWS_PER_SALT_SETTING, _DEFAULT_ROWS_PER_SALT)
    samples_per_salt = min(_SAMPLES_PER_SALT, rows_per_salt)
    num_salts = F.least(
        F.ceil(F.col("count") / samples_per_salt),
        F.lit(_SALTS_PER_TASK * num_partitions),
    )
    # At most `num_partitions` keys can exceed the mean partition size, which bounds the broadcast.
    return (
        df.filter(F.rand(0) < samples_per_salt / rows_per_salt)
        .groupBy(join_keys)
        .count()
        .filter(F.col("count") > samples_per_salt)
        .orderBy(F.desc("count"))
        .limit(num_partitions)
        .select(*join_keys, num_salts.alias("_salts"))
    )


def _estimate_size_in_bytes(df: DataFrame) -> int:
    """Estimate the memory footprint of `df` as a broadcast hash table."""
    row_bytes = sum(_value_bytes(df[field.name], field.dataType) for field in df.schema)
    return df.agg(F.sum(row_bytes + _HASH_ENTRY_BYTES)).first()[0] or 0


def _value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size as a fixed 8-byte slot plus any variable-length data."""
    match data_type:
        case StringType() | BinaryType():
            extra_bytes = F.octet_length(value)
        case StructType():
            extra_bytes = sum(
                _value_bytes(value[field.name], field.dataType) for field in data_type
            )
        case ArrayType(elementType=NumericType()):
            extra_bytes = 8 * F.array_size(value)
        case ArrayType(elementType=element_type):
            extra_bytes = F.aggregate(
                value, F.lit(0), lambda acc, x: acc + _value_bytes(x, element_type)
            )
        case MapType():
            extra_bytes = F.octet_length(F.to_json(value))
        case _:
            return F.lit(8)
    return 8 + F.coalesce(extra_bytes, F.lit(0))


def _get_int_setting(df: DataFrame, name: str, default: int) -> int:
    return int(df.sparkSession.conf.get(name, str(default)))
