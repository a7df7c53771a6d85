"""Tests for the off-heap executor memory usage of the text operators."""

import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from epiledger.llm.compression_quality import CompressionClassifier, Dictionaries
from epiledger.llm.decontamination import find_leaks
from epiledger.llm.documents import BATCH_BYTES_SETTING, BENCHMARK, limit_text_batches
from epiledger.llm.packing import token_pieces
from epiledger.llm.queries import VOCABULARY
from epiledger.llm.sampling import collect_texts
from epiledger.llm.simhash import fingerprints
from epiledger.llm.tokens import tokenizer_file
from tests.helpers import settings

OPERATORS = {
    "score": lambda docs: CompressionClassifier(
        Dictionaries(b"", b""), 0, 0, 0, 0.5
    ).score(),
    "fingerprints": lambda docs: fingerprints(docs, 4),
    "leaks": lambda docs: find_leaks(
        docs, docs.sparkSession.createDataFrame([], BENCHMARK.schema)
    ),
    "pieces": lambda docs: token_pieces(docs, tokenizer_file(VOCABULARY)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_limit_arrow_batch_size_without_truncating_text(spark, name):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    text_col = F.repeat(F.lit("word "), 10_000).alias("text")
    docs = spark.range(200, numPartitions=1).select(
        F.col("id").alias("doc_id"), text_col
    )
    spark.conf.unset(BATCH_BYTES_SETTING)
    OPERATORS[name](docs)
    batch_sizes = [
        size for (size,) in docs.mapInArrow(get_batch_sizes, "size bigint").collect()
    ]
    assert sum(batch_sizes) == 10_000_000 and max(batch_sizes) <= 2 * 1024**2 + 50_000


def test_preserves_existing_session_batch_limit(spark):
    with settings(spark, {BATCH_BYTES_SETTING: "12345678"}):
        limit_text_batches(spark)
        assert spark.conf.get(BATCH_BYTES_SETTING) == "12345678"


@pytest.mark.parametrize("count", [0, 3])
def test_collect_texts_does_not_start_python_workers(spark, monkeypatch, count):
    monkeypatch.setattr(
        SparkContext, "parallelize", lambda *_: pytest.fail("rows went by Python")
    )
    sample_df = spark.range(count).selectExpr(
        "id AS doc_id", "id AS draw", "'some words' AS text"
    )
    assert [row.doc_id for row in collect_texts(sample_df, 1000)] == list(range(count))
