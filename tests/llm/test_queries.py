"""Test the named text queries on sample corpora: SQL parity, held-out accuracy and empty tables."""

import hashlib
import re
import zlib

import duckdb
import numpy as np
import pytest

from epiledger.catalog import reference_sql
from epiledger.llm import queries
from epiledger.llm.__main__ import NAMED_QUERIES, main
from epiledger.llm.documents import BENCHMARK, DOCUMENTS, LABELS, PAGES
from tests.awkward_tables import write_table
from tests.helpers import assert_same_rows
from tests.llm.brute_force import (
    passes_luhn,
    reference_duplicate_groups,
    reference_removal,
)

TABLES = (DOCUMENTS, LABELS, BENCHMARK, PAGES)


def read_texts(spark, data_dir: str) -> dict:
    return dict(DOCUMENTS.read(spark, data_dir).select("doc_id", "text").collect())


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    "query", [queries.archived_pages, queries.benchmark_contamination]
)
def test_matches_reference_sql(spark, medium_dir, query):
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(table.path(medium_dir)).create_view(table.name)
    assert_same_rows(
        query(spark, medium_dir), connection.execute(reference_sql(query)).fetchall()
    )


def test_fingerprints_are_unsigned_hex(spark, small_dir):
    groups = reference_duplicate_groups(read_texts(spark, small_dir))
    expected = [
        (doc_id, f"{value % 2**64:016x}", root) for doc_id, value, root in groups
    ]
    assert_same_rows(queries.simhash_near_duplicates(spark, small_dir), expected)


def test_deduplicated_text_digests_match_reference(spark, small_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in reference_removal(
            read_texts(spark, small_dir), 200
        )
    ]
    assert_same_rows(queries.repeated_passages_removed(spark, small_dir), expected)


def test_quality_scores_are_accurate_and_calibrated_on_held_out_labels(
    spark, large_dir
):
    scores_df = queries.compression_quality_scores(spark, large_dir)
    rows = (
        scores_df.join(LABELS.read(spark, large_dir), "doc_id")
        .filter("held_out")
        .collect()
    )
    assert {assign_fold(row.doc_id, 5) for row in rows} == {0}
    scores, predictions, labels = np.array(
        [(r.score, r.predicted, r.quality) for r in rows]
    ).T
    assert (
        predictions[labels == 1].mean() >= 0.99
        and predictions[labels == 0].mean() <= 0.1
    )
    assert np.mean((scores - labels) ** 2) <= 0.01


def test_quality_rules_are_accurate_on_held_out_labels(spark, large_dir):
    result_df = queries.quality_rule_verdicts(spark, large_dir).filter(
        "not base_failed"
    )
    rows = result_df.join(LABELS.read(spark, large_dir), "doc_id").collect()
    assert (
        np.mean(
            [row.kept == row.quality for row in rows if assign_fold(row.doc_id, 5) == 0]
        )
        >= 0.99
    )


def test_language_predictions_are_accurate_on_held_out_documents(spark, large_dir):
    predictions_df = queries.predicted_languages(spark, large_dir).filter("held_out")
    rows = predictions_df.join(
        DOCUMENTS.read(spark, large_dir).drop("text"), "doc_id"
    ).collect()
    assert {assign_fold(row.doc_id, 3) for row in rows} == {1}
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.99


def test_held_out_labels_and_languages_do_not_leak_into_training(
    spark, small_dir, tmp_path
):
    docs = DOCUMENTS.read(spark, small_dir).collect()
    relabelled = [
        (*d[:2], "xx" if assign_fold(d.doc_id, 3) == 1 else d.lang, None, 0)
        for d in docs
    ]
    write_table(tmp_path, DOCUMENTS, relabelled)
    labels = LABELS.read(spark, small_dir).collect()
    write_table(
        tmp_path,
        LABELS,
        [(n, quality ^ (assign_fold(n, 5) == 0), 0) for n, quality, _ in labels],
    )
    for query in (queries.compression_quality_scores, queries.predicted_languages):
        assert_same_rows(query(spark, str(tmp_path)), query(spark, small_dir))


def test_replaces_all_pii_and_leaves_other_documents_unchanged(spark, medium_dir):
    pii_pattern = (
        r"\S+@\S+|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|[0-9a-fA-F]{40}"
    )
    original_texts = read_texts(spark, medium_dir)
    total_replaced = 0
    for row in queries.pseudonymised_documents(spark, medium_dir).collect():
        matches = re.findall(pii_pattern, original_texts[row.doc_id])
        values = [
            value for value in matches if not value.isdigit() or passes_luhn(value)
        ]
        assert row.n_replaced == len(values) and not any(
            value in row.text for value in values
        )
        assert values or row.text == original_texts[row.doc_id]
        total_replaced += len(values)
    assert total_replaced > 50


@pytest.mark.parametrize("name", NAMED_QUERIES)
def test_cli_writes_no_rows_for_empty_tables(spark, tmp_path, name):
    for table in TABLES:
        write_table(tmp_path / "data", table, [])
    main([name, f"{tmp_path}/data", f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").collect() == []
