"""Test the compression classifier on unseen texts and the size limits of its training sample."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from epiledger.llm.compression_quality import fit_compression_classifier
from epiledger.llm.sampling import collect_texts, corpus_weights, sample_labelled
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    junk,
    labelled_corpus,
    physical_plan,
    prose,
)


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_compression_classifier(*labelled_corpus(spark))


def score_texts(spark, classifier, texts) -> list[float]:
    scored_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", classifier.score()
    )
    assert "Exchange" not in physical_plan(scored_df)
    return [score for _, score in sorted(scored_df.collect())]


def test_classifies_unseen_texts_of_any_length(spark, classifier):
    sizes = [40, 41, 300, 301, 5000, 5001]
    assert (
        min(score_texts(spark, classifier, [prose(900 + size, size) for size in sizes]))
        > 0.7
    )
    assert (
        max(score_texts(spark, classifier, [junk(900 + size, size) for size in sizes]))
        < 0.3
    )


def test_score_uses_full_text(spark, classifier):
    (score,) = score_texts(
        spark, classifier, [f"{prose(700, 2000)} {junk(701, 30_000)}"]
    )
    assert score < 0.3


def test_handles_edge_case_rows(classifier, awkward_docs, no_docs):
    rows = awkward_docs.select("text", classifier.score()).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in rows
    )
    assert {score for text, score in rows if not text} == {classifier.prior}
    assert len(set(rows)) == len({text for text, _ in rows})
    assert no_docs.select(classifier.score()).collect() == []


@pytest.mark.parametrize(
    ("labels", "prior"),
    [
        ([], 0.5),
        ([(4, 1), (4, 1), (7, 1), (6, None), (None, 0), (99, 0), (5, 7)], 0.75),
    ],
)
def test_falls_back_to_prior_when_a_class_is_missing(
    spark, awkward_docs, labels, prior
):
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int")
    classifier = fit_compression_classifier(awkward_docs, labels)
    assert score_texts(spark, classifier, [None, "text", junk(1, 50)]) == pytest.approx(
        [prior] * 3
    )


def test_fits_on_a_few_short_texts(spark):
    docs_df = make_documents_df(
        spark, enumerate(["#$ #$ #$ #$!", "good words", "$# #$ #$ #$!", "good word"])
    )
    labels_df = docs_df.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    (score,) = score_texts(
        spark, fit_compression_classifier(docs_df, labels_df), ["good words"]
    )
    assert 0 < score < 1


def test_sample_is_bounded_class_balanced_and_deterministic(spark):
    docs_df = make_documents_df(
        spark, {n: "x" * (10_000 if n % 50 == 1 else 100) for n in range(2000)}
    )
    labels_df = docs_df.select(
        "doc_id", (F.col("doc_id") % 10 > 0).cast("int").alias("label")
    )
    rows = collect_texts(
        sample_labelled(docs_df, labels_df, max_rows=100), max_bytes=6000
    )
    assert len(rows) == 60 and min(Counter(row.label for row in rows).values()) > 18
    assert corpus_weights(rows) @ [row.label for row in rows] / 60 == pytest.approx(0.9)
    assert rows == collect_texts(
        sample_labelled(docs_df.repartition(5), labels_df, 100), 6000
    )
