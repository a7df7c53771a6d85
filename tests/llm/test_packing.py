"""Test encoding against the reference tokenizer, and packing against invariants and brute force."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from epiledger.llm import packing
from epiledger.llm.queries import VOCABULARY
from epiledger.llm.tokens import BatchEncoder, tokenizer_file
from tests.helpers import assert_same_rows
from tests.llm.brute_force import reference_packing, validate_sequences
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose

FRAGMENTS = [*" \n\t\x1c\x85  　aé日😀1!,\x00", "  ", " ", "'s", "the", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[VOCABULARY, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = tokenizer_file(request.param).read_text("utf-8")
    return BatchEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_batch_encoder_matches_reference_tokenizer(encoders, texts):
    batch_encoder, tokenizer = encoders
    ids, offsets = batch_encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_edge_case_rows_round_trip(awkward_docs):
    packed_df = packing.pack_pieces(
        packing.token_pieces(awkward_docs, tokenizer_file(VOCABULARY))
    )
    rows = packed_df.collect()
    assert_same_rows(
        [row[:6] for row in rows], reference_packing(EDGE_CASE_TEXTS, 2048)
    )
    expected = {
        sequence_id: [token for piece in pieces for token in piece.ids]
        for sequence_id, pieces in validate_sequences(rows, 2048).items()
    }
    assert {
        row[0]: row.ids for row in packing.assemble_sequences(packed_df).collect()
    } == expected


def test_packing_is_near_optimal_with_many_equal_lengths(spark, as_if_huge):
    texts = {n: prose(n, n % 31) if n % 3 else "the same" for n in range(600)}
    pieces_df = packing.token_pieces(
        make_documents_df(spark, texts), tokenizer_file(VOCABULARY), capacity=64
    )
    rows = packing.pack_pieces(pieces_df, capacity=64).collect()
    assert_same_rows([row[:6] for row in rows], reference_packing(texts, 64))
    assert (
        len(validate_sequences(rows, 64))
        <= math.ceil(sum(row.length for row in rows) / 64) + 1
    )


def test_handles_empty_input(no_docs):
    pieces_df = packing.token_pieces(no_docs, tokenizer_file(VOCABULARY))
    assert packing.pack_pieces(pieces_df).collect() == []


def test_rejects_piece_exceeding_capacity(spark):
    pieces_df = spark.createDataFrame(
        [(1, 0, 9)], "doc_id bigint, piece int, length bigint"
    )
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.pack_pieces(pieces_df, capacity=8)


@given(st.lists(st.integers(1, 40), max_size=9), st.integers(0, 60))
def test_best_subset_sum_matches_brute_force(lengths, capacity):
    selected = packing.best_subset_sum(Counter(lengths), capacity)
    sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert sum(selected) == max(total for total in sums if total <= capacity)
    assert Counter(selected) <= Counter(lengths)


def test_minimum_slack_outperforms_greedy_longest_first():
    assert list(packing.plan_bins({4: 2, 3: 4}, 10)) == [(Counter({4: 1, 3: 2}), 2)]


def test_plan_size_is_bounded_regardless_of_corpus_size():
    rng = random.Random(2)
    counts = {length: rng.randrange(10**11) for length in range(1, 257)}
    plan = list(packing.plan_bins(counts, 256))
    packed_counts = Counter()
    for pattern, num_bins in plan:
        packed_counts.update(
            {length: count * num_bins for length, count in pattern.items()}
        )
    assert packed_counts == counts and len(plan) < 3 * 256
