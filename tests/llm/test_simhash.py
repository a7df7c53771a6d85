"""Test SimHash grouping against reference fingerprints and an all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from epiledger.llm import simhash
from tests.helpers import assert_same_rows
from tests.llm.brute_force import (
    reference_duplicate_groups,
    reference_connected_components,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose


def test_groups_near_duplicates_across_small_tiles(spark, as_if_huge):
    rng, texts = random.Random(0), {}
    for doc_id in range(150):
        words = prose(doc_id % 3, 200).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(200)] = f"Changed{doc_id}"
        texts[doc_id] = rng.choice(" \n\t").join(words)
    expected = reference_duplicate_groups(texts)
    assert (
        3
        < len({root for *_, root in expected})
        < len({value for _, value, _ in expected})
    )
    assert_same_rows(
        simhash.simhash_groups(make_documents_df(spark, texts), block_rows=4), expected
    )


def test_handles_edge_case_rows(awkward_docs):
    assert_same_rows(
        simhash.simhash_groups(awkward_docs),
        reference_duplicate_groups(EDGE_CASE_TEXTS),
    )


def test_keeps_first_document_per_group_and_preserves_columns(awkward_docs):
    deduped_df = simhash.drop_near_duplicates(awkward_docs)
    assert deduped_df.columns == awkward_docs.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [
        -5,
        1,
        4,
        5,
        7,
        8,
        2**62,
    ]


def test_handles_empty_input(no_docs):
    assert simhash.simhash_groups(no_docs).collect() == []


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 20])
def test_bit_sliced_counters_match_brute_force_hamming_search(radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(100)]
    for num_flips in [radius, radius + 1] * 100:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << b for b in rng.sample(range(64), num_flips))
        )
    rng.shuffle(fingerprints)
    tiles = [0] * 1 + [1] * 63 + [2] * 170 + [3] * 66
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64)
    batch = pa.record_batch({"fingerprint": signed_fingerprints, "tile": tiles})
    expected = reference_connected_components(
        range(300),
        lambda a, b: tiles[a] == tiles[b]
        and (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius,
    )
    assert (
        dict(enumerate(simhash._link_similar_fingerprints(batch, radius).roots))
        == expected
    )


@pytest.mark.parametrize(
    ("millions", "masks"), [(0, 5), (2, 5), (100, 15), (50_000, 35)]
)
def test_mask_count_scales_with_corpus_without_false_negatives(millions, masks):
    rng = random.Random(1)
    selected_masks = simhash.table_masks(
        simhash.choose_part_count(millions * 10**6, 4, 1024), 4
    )
    assert len(selected_masks) == masks
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in selected_masks)


def test_skewed_bucket_is_matched_with_wider_masks(spark, monkeypatch):
    rng = random.Random(5)
    mask_calls = []
    original_table_masks = simhash.table_masks
    varying_bits = [bit for bit in range(60) if bit % 5]
    fingerprints = [
        sum(1 << bit for bit in rng.sample(varying_bits, 24)) for _ in range(150)
    ]
    # Flip four or five bits, changing every part except the skewed bucket's key.
    fingerprints += [
        fingerprints[n] ^ (0b11110, 0b1011110)[n % 2] << 5 * (n % 10)
        for n in range(150)
    ]
    fingerprints_df = spark.createDataFrame(
        list(enumerate(fingerprints)), "member bigint, fingerprint bigint"
    )
    monkeypatch.setattr(
        simhash,
        "table_masks",
        lambda *args: mask_calls.append(args) or original_table_masks(*args),
    )
    links = simhash._find_near_duplicate_links(
        fingerprints_df, parts=5, radius=4, block_rows=4
    ).collect()
    assert {tuple(sorted(link)) for link in links} == {
        (n, n + 150) for n in range(0, 150, 2)
    }
    assert mask_calls == [(5, 4), (7, 4)]
