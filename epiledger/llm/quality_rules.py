"""Document quality filtering using two fixed base rules and a learned, interpretable decision list.

Statistics and rules are built-in Spark expressions, evaluated in a single pass with no shuffle or
Python UDFs.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiledger.llm.decision_list import Rule, first_matching_rule, learn_rules
from epiledger.llm.sampling import binary_labels, corpus_weights, sample_labelled
from epiledger.llm.text_statistics import text_statistics

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Features available to the learned rules, as (numerator, denominator) count columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = 10_000
) -> list[Rule]:
    """Learn rejection rules from the text statistics of at most `max_rows` labelled documents.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). Other label values and documents
    that fail the base rules are ignored. Returns no rules unless both classes are present.
    """
    sample = sample_labelled(docs, binary_labels(labels, "quality"), max_rows)
    metadata_cols = ("draw", "doc_id", "label", "label_rows")
    passing = text_statistics(sample, *metadata_cols).filter(~_fails_base_rules())
    rows = sorted(
        passing.withColumns(_feature_columns())
        .select(*metadata_cols, *RATIOS)
        .collect()
    )
    features = {name: np.array([row[name] for row in rows]) for name in RATIOS}
    is_bad = np.array([row.label == 0 for row in rows], bool)
    return learn_rules(features, is_bad, corpus_weights(rows))


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row's `doc_id`, `text_statistics`, `base_failed`, `kept` and `rejected_by`.

    A document fails the base rules if it has fewer than 50 words or over half of them are in
    repeated windows. Otherwise, the first matching rule rejects it and is recorded in `rejected_by`.

    Each row is evaluated independently on its full text, so null or duplicate ids and other columns
    have no effect. Null or empty text has no words and fails the base rules. Empty input returns
    no rows.
    """
    base_failed = F.col("base_failed")
    rejected_by = F.when(~base_failed, first_matching_rule(rules, _feature_columns()))
    return (
        text_statistics(docs, "doc_id")
        .withColumn("base_failed", _fails_base_rules())
        .withColumns(
            {"kept": ~base_failed & rejected_by.isNull(), "rejected_by": rejected_by}
        )
    )


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    return (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )


def _feature_columns() -> dict[str, Column]:
    return {
        name: F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
