"""Text corpus table schemas and shared helpers for sanitising and deduplicating documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiledger.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)

# Binary (0 or 1) quality and toxicity labels for a subset of the documents.
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")

# Evaluation items that must be excluded from the training data.
BENCHMARK = Table("benchmark", "item_id bigint, text string")

# Raw web pages.
PAGES = Table("pages", "page_id bigint, url string, html string")

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TEXT_BATCH_BYTES = 2 * 1024**2


def limit_text_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 2 MiB, unless the session already sets a limit.

    By default a batch of documents is tens of megabytes. The executor and its Python workers hold
    several off-heap copies and retain that memory after the task ends. Texts are never truncated.
    The setting is left on the session because Spark only reads it at execution time.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(_TEXT_BATCH_BYTES))


def sanitised_text() -> Column:
    """Return `text` with nulls replaced by the empty string and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with an operator's own columns."""
    return docs.select(F.col("doc_id").cast("bigint"), sanitised_text())


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per `key`, for operators that reference documents by id.

    Rows with a null key cannot be referenced and are dropped. Among duplicates, the row with the
    greatest `content_col` value is kept. The key column is checked on its own first, so no text is
    shuffled when there are no duplicates.
    """
    df = df.filter(F.col(key).isNotNull())
    if not df.select(key).groupBy(key).count().filter(F.col("count") > 1).count():
        return df
    sort_key = F.struct(content_col, F.to_json(F.struct("*")))
    packed = df.select(key, F.struct("*").alias("row"), sort_key.alias("preference"))
    return (
        packed.groupBy(key)
        .agg(F.max_by("row", "preference").alias("row"))
        .select("row.*")
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row is in `fold`, by the CRC-32 of its `doc_id` string mod `num_folds`."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
