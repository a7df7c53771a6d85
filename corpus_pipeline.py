"""Five-stage `epiledger.llm` pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
return the `documents` schema and drop any other columns. Every stage drops rows with a null
`doc_id`, deduplicates by `doc_id` (keeping the maximum text value), processes long texts without
truncation, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiledger.llm.compression_quality import (
    MIN_QUALITY_SCORE,
    fit_compression_classifier,
)
from epiledger.llm.decontamination import drop_contaminated
from epiledger.llm.documents import (
    BENCHMARK,
    DOCUMENTS,
    LABELS,
    in_fold,
    deduplicate_by_key,
)
from epiledger.llm.line_dedup import drop_repeated_lines
from epiledger.llm.packing import pack_pieces, token_pieces
from epiledger.llm.queries import QUALITY_HOLD_OUT, VOCABULARY
from epiledger.llm.simhash import drop_near_duplicates
from epiledger.llm.tokens import tokenizer_file
from epiledger.workspace import store

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by compression classifier score. Null or empty texts score the prior."""
    docs = deduplicate_by_key(docs.select(*COLUMNS))
    labels = LABELS.read(spark, sf_dir).filter(~in_fold(*QUALITY_HOLD_OUT))
    classifier = fit_compression_classifier(DOCUMENTS.read(spark, sf_dir), labels)
    return docs.filter(classifier.score() >= MIN_QUALITY_SCORE)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left with no words.

    Null and empty texts pass through unchanged. `n_chars` is recomputed.
    """
    return drop_repeated_lines(docs.select(*COLUMNS)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=4, radius=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs.select(*COLUMNS), BENCHMARK.read(spark, sf_dir))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ids and packed position. Null or empty text is one end token."""
    return pack_pieces(token_pieces(docs, tokenizer_file(VOCABULARY)))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to shared storage."""
    df = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        df = store(stage(spark, df, sf_dir), name)
    return df
