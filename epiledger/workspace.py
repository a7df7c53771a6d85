"""Working space on the storage that all executors share, named by `spark.checkpoint.dir`."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory on shared storage.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not checkpoint_dir:
            if sc.master != "local" and not sc.master.startswith("local["):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder all executors reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="epiledger-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def unique_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame as Parquet; an alternative to `materialize` for large or wide data.

    Downstream queries benefit from column pruning and accurate size statistics. The upstream
    shuffle files are never read again, so Spark is configured to clean them up immediately.
    """
    spark = df.sparkSession
    folder = unique_folder_path(spark, prefix)
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_cleanup)
    return spark.read.schema(df.schema).parquet(folder)
