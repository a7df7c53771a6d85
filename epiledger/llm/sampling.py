"""Size-limited sampling of labelled documents for classifier training."""

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from epiledger.llm.documents import select_id_and_text
from epiledger.operators.skew import lookup_join
from epiledger.workspace import materialize

_MAX_SINGLE_TEXT_SHARE = 0.25


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return `doc_id` and `label` for rows where `column` is 0 or 1."""
    return labels.select("doc_id", F.col(column).alias("label")).filter(
        F.col("label").isin(0, 1)
    )


def sample_labelled(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` documents, roughly balanced by label where class sizes allow.

    `labels` has `doc_id` and `label`. Rows with a null in either are ignored, and a document with
    several labels gets the smallest. Sampling depends only on ids and labels, not on partitioning.
    Returns `doc_id`, `text`, `label`, `label_rows` (total documents with that label) and the sort
    key `draw`. Any prefix of the sample ordered by `draw` is itself a balanced sample.
    """
    docs = select_id_and_text(docs)
    labelled = materialize(
        labels.select(F.col("doc_id").cast("bigint"), "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    label_counts = labelled.groupBy("label").agg(F.count("*").alias("label_rows"))
    uniform_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
    sampled_labels = (
        lookup_join(labelled, label_counts, ["label"])
        .withColumn("draw", uniform_hash * F.col("label_rows"))
        .filter(F.col("draw") < max_rows)
        .orderBy("draw", "doc_id")
        .limit(max_rows)
    )
    sample = docs.join(F.broadcast(sampled_labels), "doc_id")
    return sample.groupBy(sampled_labels.columns).agg(F.max("text").alias("text"))


def collect_texts(sample: DataFrame, max_bytes: int) -> list[Row]:
    """Collect rows in `draw` order up to `max_bytes` of text, skipping texts that are too large."""
    sample = materialize(sample)
    remaining_bytes, selected_ids = max_bytes, []
    sizes = sample.select("draw", "doc_id", F.octet_length("text")).collect()
    for _, doc_id, size in sorted(sizes):
        if size <= min(remaining_bytes, max_bytes * _MAX_SINGLE_TEXT_SHARE):
            remaining_bytes -= size
            selected_ids.append(doc_id)
    # Use an Arrow table: a list would start a second pool of Python workers on every executor.
    ids_df = sample.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(selected_ids, "int64")})
    )
    rows = sample.join(F.broadcast(ids_df), "doc_id").collect()
    return sorted(rows, key=lambda row: (row.draw, row.doc_id))


def corpus_weights(rows: Sequence[Row]) -> np.ndarray:
    """Return sample weights with mean 1 that restore the labelled corpus's class distribution."""
    sample_counts = Counter(row.label for row in rows)
    weights = np.array([row.label_rows / sample_counts[row.label] for row in rows])
    return weights / weights.mean() if rows else weights
