"""Named queries that run each text operator on a data directory with its default arguments."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiledger.llm import decontamination, line_dedup, packing, simhash, warc
from epiledger.llm.compression_quality import (
    MIN_QUALITY_SCORE,
    fit_compression_classifier,
)
from epiledger.llm.documents import BENCHMARK, DOCUMENTS, LABELS, PAGES, in_fold
from epiledger.llm.expressions import total
from epiledger.llm.language_id import fit_language_model
from epiledger.llm.pseudonyms import pseudonymise
from epiledger.llm.quality_rules import apply_quality_rules, fit_quality_rules
from epiledger.llm.suffix_dedup import remove_repeats
from epiledger.llm.tokens import tokenizer_file
from epiledger.workspace import unique_folder_path

VOCABULARY = "byte_bpe_50k.json"

# Folds held out from training for evaluation, as (fold index, number of folds).
QUALITY_HOLD_OUT = (0, 5)
LANGUAGE_HOLD_OUT = (1, 3)

PSEUDONYM_KEY_SETTING = "spark.epiledger.pseudonymSecret"
# This key is public, so anyone can reverse its pseudonyms. Use it only with synthetic data.
DEMO_KEY = "public trial key"


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the first document in its group."""
    groups = simhash.simhash_groups(DOCUMENTS.read(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in 2,048-token training sequences."""
    pieces = packing.token_pieces(
        DOCUMENTS.read(spark, data_dir), tokenizer_file(VOCABULARY)
    )
    return packing.pack_pieces(pieces.drop("ids"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items with at least 80% of their five-word shingles in each document."""
    docs = DOCUMENTS.read(spark, data_dir)
    leaks = decontamination.find_leaks(docs, BENCHMARK.read(spark, data_dir))
    return decontamination.contamination_report(docs, leaks)


def compression_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier fitted on the training folds."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = in_fold(*QUALITY_HOLD_OUT)
    classifier = fit_compression_classifier(
        docs, LABELS.read(spark, data_dir).filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), classifier.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages as seekable WARC files, then read them back and list the records."""
    raw_dir = unique_folder_path(spark, "warc-written")
    seekable_dir = unique_folder_path(spark, "warc-seekable")
    warc.write_pages(PAGES.read(spark, data_dir), raw_dir, datetime.now(UTC))
    reports = warc.normalise_archives(spark, raw_dir, seekable_dir)
    if corrupt_archive := reports.filter(F.col("damage").isNotNull()).first():
        raise OSError(f"{corrupt_archive.source}: {corrupt_archive.damage}")

    is_revisit = F.col("record_type") == "revisit"
    size = F.when(is_revisit, F.col("stated_bytes")).otherwise(F.length("payload"))
    stated_digest = F.substring_index("stated_digest", ":", -1)
    digest = F.when(is_revisit, stated_digest).otherwise(F.sha2("payload", 256))
    return warc.read_records(warc.read_index(spark, seekable_dir)).select(
        warc.page_id_of("record_id").alias("page_id"),
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        warc.page_id_of("refers_to").alias("refers_to"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality filter result."""
    docs = DOCUMENTS.read(spark, data_dir)
    labels = LABELS.read(spark, data_dir).filter(~in_fold(*QUALITY_HOLD_OUT))
    results = apply_quality_rules(docs, fit_quality_rules(docs, labels))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with deterministic, format-preserving pseudonyms."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, DEMO_KEY)
    return pseudonymise(DOCUMENTS.read(spark, data_dir), key)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus within edit distance 3, keeping the first occurrence."""
    return line_dedup.dedup_lines(DOCUMENTS.read(spark, data_dir))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated passages of at least 200 bytes.

    Returns each document's removal counts and a digest of its remaining content.
    """
    lengths = F.transform("spans", lambda span: span["end"] - span["start"])
    return remove_repeats(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        total(lengths).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and family with a model fitted on the training folds."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = in_fold(*LANGUAGE_HOLD_OUT)
    predictions = fit_language_model(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )
