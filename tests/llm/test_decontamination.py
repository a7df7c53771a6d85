"""Test the containment search against a brute-force comparison of all document-item pairs."""

import random

import pytest
import regex

from epiledger.llm import decontamination
from epiledger.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from epiledger.llm.documents import BENCHMARK
from epiledger.workspace import store
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    physical_plan,
    prose,
    with_conflicting_columns,
)


def shingles(text: str | None) -> set[tuple]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def reference_contamination(texts: dict, items: dict) -> list[tuple]:
    item_shingles = {
        item_id: ngrams for item_id, text in items.items() if (ngrams := shingles(text))
    }
    doc_shingles = {doc_id: shingles(text) for doc_id, text in texts.items()}
    overlaps = [
        (d, i, len(a & b) / len(b))
        for d, a in doc_shingles.items()
        for i, b in item_shingles.items()
    ]
    return [overlap for overlap in overlaps if overlap[2] >= 0.8]


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), BENCHMARK.schema)


@pytest.fixture
def searches(monkeypatch) -> list[str]:
    """Capture the physical plan of each shard's document scan."""
    plans = []

    def store_spy(df, purpose):
        plans.append(physical_plan(df))
        return store(df, purpose)

    monkeypatch.setattr(decontamination, "store", store_spy)
    return plans


@pytest.mark.parametrize(("shard_bytes", "shards"), [(64 * 1024**2, 1), (20_000, 3)])
def test_detects_exact_truncated_split_and_reformatted_items(
    spark, searches, shard_bytes, shards
):
    rng = random.Random(4)
    items = {n: prose(1000 + n, [5, 6, 9, 14, 30, 60, 400][n % 7]) for n in range(42)}
    texts = {}
    for doc_id in range(400):
        words = items[doc_id % 42].split()
        midpoint = len(words) // 2
        injected_words = [
            words,
            [f"“{word.upper()}”," for word in words],
            words[: 4 + round((len(words) - 4) * rng.uniform(0.7, 0.9))],
            [*words[max(midpoint - 4, 0) :], prose(doc_id, 300), *words[:midpoint]],
            [],
        ][doc_id % 5]
        texts[doc_id] = " ".join(
            [prose(doc_id, rng.choice([0, 7, 900])), *injected_words]
        )
    expected = reference_contamination(texts, items)
    assert 250 < len(expected) < 320
    docs_df = make_documents_df(spark, texts)
    leaks_df = find_leaks(
        docs_df, make_benchmark_df(spark, items.items()), shard_bytes=shard_bytes
    )
    assert_same_rows(leaks_df, expected)
    assert len(searches) == shards and all("MapInArrow" in plan for plan in searches)
    assert not any("Exchange" in plan for plan in [*searches, physical_plan(leaks_df)])
    assert "MapInArrow" not in physical_plan(
        leaks_df
    ), "the result must not keep an index alive"


def test_detects_all_short_duplicates_in_same_block(spark):
    items = {1: prose(1, 21), 2: prose(2, 36)}
    leaks_df = find_leaks(
        make_documents_df(spark, enumerate([items[1]] * 50)),
        make_benchmark_df(spark, items.items()),
    )
    assert leaks_df.count() == 50


def test_does_not_match_across_document_boundaries(spark):
    words = prose(1, 20).split()
    docs_df = make_documents_df(
        spark, {1: " ".join(words[:10]), 2: " ".join(words[10:])}
    ).coalesce(1)
    assert (
        find_leaks(docs_df, make_benchmark_df(spark, [(1, " ".join(words))])).collect()
        == []
    )


def test_handles_edge_case_rows(spark, awkward_docs):
    suffix = " ".join(EDGE_CASE_TEXTS[5].split()[-12:])
    rows = [(1, suffix), (1, suffix), (2, suffix), (3, None), (4, "one"), (5, "")]
    benchmark_df = with_conflicting_columns(
        make_benchmark_df(spark, [*rows, (None, EDGE_CASE_TEXTS[7])])
    )
    assert_same_rows(
        contamination_report(awkward_docs, find_leaks(awkward_docs, benchmark_df)),
        [
            (n, True, 1.0, [1, 2]) if n == 5 else (n, False, 0.0, [])
            for n in EDGE_CASE_TEXTS
        ],
    )
    clean_df = drop_contaminated(awkward_docs, benchmark_df)
    assert clean_df.columns == awkward_docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == sorted(
        EDGE_CASE_TEXTS.keys() - {5}
    )


def test_empty_corpus_or_benchmark_returns_no_leaks(spark, no_docs, awkward_docs):
    assert (
        find_leaks(no_docs, make_benchmark_df(spark, [(1, prose(1, 20))])).collect()
        == []
    )
    assert find_leaks(awkward_docs, make_benchmark_df(spark, [])).collect() == []
