"""Test sparse suffix array deduplication against brute-force sliding-window counts."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epiledger.llm.suffix_dedup import remove_repeats
from epiledger.llm.suffix_sort import ByteStrings
from tests.helpers import assert_same_rows
from tests.llm.brute_force import reference_removal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"\xff", b"a", b"seven b"])).map(b"".join)
    )
)
def test_multikey_quicksort_matches_builtin_sort(strings):
    order = ByteStrings(pa.array(strings, pa.binary())).multikey_quicksort()
    assert sorted(order) == list(range(len(strings)))
    assert [strings[index] for index in order] == sorted(strings)


def test_removes_only_repeats_of_at_least_window_size(spark):
    passages = [
        prose(n, 100, "abcdefghij")[:size] for n, size in enumerate([199, 200, 201])
    ]
    texts = {n: f"{prose(n + 9, 50)}<{passages[n % 3]}>" for n in range(3)}
    texts |= {n: f"[{passages[n % 3]}]{prose(n + 9, 50)}" for n in range(3, 6)}
    split_passage = prose(20, 100, "klmnopqrs")[:240]
    texts |= {
        6: split_passage[:120],
        7: split_passage[120:],
        8: split_passage,
        9: "z" * 200,
        10: "y" * 201,
    }
    texts |= {11: "é" + "ü" * 99 + "xé", 12: "ũ" + "ü" * 99 + "xè"}
    rows = remove_repeats(make_documents_df(spark, texts).coalesce(1)).collect()
    assert_same_rows(rows, reference_removal(texts, 200))
    bytes_removed = [row.n_bytes - len(row.kept) for row in sorted(rows)]
    assert bytes_removed == [0, 200, 201, 0, 200, 201, 0, 0, 0, 0, 201, 201, 201]


@pytest.mark.parametrize("window", [1, 13, 64, 200])
def test_removes_frequent_passages_spanning_many_buckets(spark, as_if_huge, window):
    rng, texts = random.Random(window), {}
    passage = prose(0, window + 5)[: 2 * window + 5]
    for doc_id in range(250):
        start = rng.randrange(window)
        noise = ["".join(rng.choices("ab", k=rng.randrange(25))) for _ in range(3)]
        excerpt = passage[start : start + rng.randint(window // 2, window + 3)]
        common_substring = prose(1, window)[: max(window - 9, 0)]
        texts[doc_id] = noise[0] + excerpt + noise[1] + common_substring + noise[2]
    texts[250] = "unique: ☃"
    deduped_df = remove_repeats(
        make_documents_df(spark, texts), window, bucket_bytes=3000 + 25 * window
    )
    assert_same_rows(deduped_df, reference_removal(texts, window))


def test_handles_tiny_buckets_with_every_suffix_on_a_boundary(spark):
    texts = {n: f"{prose(n, 6)} {prose(99, 50)} {prose(n + 50, 6)}" for n in range(6)}
    assert_same_rows(
        remove_repeats(make_documents_df(spark, texts), 200, 300),
        reference_removal(texts, 200),
    )


def test_handles_edge_case_rows(awkward_docs):
    assert_same_rows(
        remove_repeats(awkward_docs), reference_removal(EDGE_CASE_TEXTS, 200)
    )


def test_handles_long_duplicates_and_periodic_text(spark):
    long_text = prose(5, 30_000)
    texts = {
        1: long_text,
        2: f"{long_text[:100_000]}!{long_text[100_000:]}",
        3: "ab " * 60_000 + "end",
    }
    assert_same_rows(
        remove_repeats(make_documents_df(spark, texts)), reference_removal(texts, 200)
    )


def test_handles_empty_input(no_docs):
    assert remove_repeats(no_docs).collect() == []
