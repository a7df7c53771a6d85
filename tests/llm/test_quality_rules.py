"""Test text statistics against a pure-Python reference, and rule learning against known rules."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from epiledger.llm import text_statistics
from epiledger.llm.decision_list import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from epiledger.llm.quality_rules import apply_quality_rules, fit_quality_rules
from tests.helpers import assert_same_rows
from tests.llm import corpus
from tests.llm.brute_force import split_words

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


@pytest.mark.parametrize("colliding_hashes", [False, True])
def test_metrics_match_reference_on_repetitive_texts(
    spark, monkeypatch, colliding_hashes
):
    if colliding_hashes:
        monkeypatch.setattr(
            text_statistics.F, "xxhash64", lambda *_: F.lit(-1).cast("bigint")
        )
    rng = random.Random(6)
    fragments = ["a ", "b ", "A ", "😀 ", "\n", "\r\n", "\t", "#&<| ", "a", " ", "\x0b"]
    texts = {n: "".join(rng.choices(fragments, k=n)) for n in range(200)}
    texts |= {
        -1: "a a a a",
        -2: "a a a",
        -3: corpus.prose(1, 49),
        -4: corpus.prose(1, 50),
    }
    result_df = apply_quality_rules(corpus.make_documents_df(spark, texts), [])
    assert_same_rows(
        result_df.select("doc_id", *BASE_COLUMNS),
        [(n, *reference_base_metrics(texts[n])) for n in texts],
    )


def test_handles_edge_case_rows(spark, awkward_docs, no_docs):
    labels = [(5, 1), (5, 0), (7, 1), (6, None), (None, 0), (1, 0), (-5, 0)]
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int")
    rules = fit_quality_rules(awkward_docs, labels)
    assert_same_rows(
        apply_quality_rules(awkward_docs, rules).select("doc_id", *BASE_COLUMNS),
        [
            (doc_id, *reference_base_metrics(text))
            for doc_id, text in corpus.EDGE_CASE_ROWS
        ],
    )
    assert fit_quality_rules(no_docs, labels) == []
    assert apply_quality_rules(no_docs, rules).collect() == []


def test_learned_rules_reject_unseen_low_quality_text_without_udfs_or_shuffle(spark):
    rules = fit_quality_rules(*corpus.labelled_corpus(spark))
    texts = {
        n: (corpus.prose if n % 3 else corpus.junk)(n, 100) for n in range(900, 960)
    }
    result_df = apply_quality_rules(
        corpus.make_documents_df(spark, texts | {1: "too short"}), rules
    )
    for row in result_df.collect():
        assert row.kept == (row.doc_id > 1 and row.doc_id % 3 > 0)
        assert (row.rejected_by in map(str, rules)) == (row.doc_id % 3 == 0)
    assert not re.search(
        "EvalPython|Arrow|Pandas|Exchange", corpus.physical_plan(result_df)
    )


def test_sequential_covering_recovers_known_rules_from_noisy_labels():
    def make_dataset(seed: int):
        features = dict(zip("abcd", np.random.default_rng(seed).random((4, 4000))))
        return features, (features["a"] > 0.7) & (features["b"] <= 0.4) | (
            features["c"] > 0.9
        )

    features, labels = make_dataset(1)
    noisy_labels = labels ^ (np.random.default_rng(2).random(4000) < 0.03)
    rules = learn_rules(features, noisy_labels, np.ones(4000))
    features, labels = make_dataset(3)
    assert (
        np.any([rule.holds(features) for rule in rules], axis=0) == labels
    ).mean() > 0.985
    assert len(rules) <= 4


def test_reports_first_matching_rule(spark):
    rules = [
        Rule((Condition("x", True, 1.5), Condition("x", False, 2.0))),
        Rule((Condition("x", True, 0.0),)),
    ]
    matches_df = spark.range(4).select(first_matching_rule(rules, {"x": F.col("id")}))
    assert [row[0] for row in matches_df.collect()] == [
        None,
        "x > 0",
        "x > 1.5 and x <= 2",
        "x > 0",
    ]
