"""Small synthetic corpora for testing the text operators."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ka to mi ra sen vol dur ish que ló ñe zü pa li on est".split()

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row key count member root tile line length first firsts spans start end hash fingerprint "
    "score label draw found kept n_words n_lines n_removed piece offset size digest _salt _salts"
).split()


def prose(seed: int, words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )


def junk(seed: int, words: int) -> str:
    """Generate low-quality text with symbol noise, or in uppercase with exclamation marks."""
    text = prose(seed, words)
    return text.replace(" ", "### ") if seed % 2 else text.upper().replace(" ", "!! ")


def make_documents_df(spark: SparkSession, rows: Iterable[tuple] | dict) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text)` pairs."""
    rows = list(rows.items() if isinstance(rows, dict) else rows)
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("theirs")))


def labelled_corpus(
    spark: SparkSession, num_docs: int = 240
) -> tuple[DataFrame, DataFrame]:
    """Return documents and their quality labels. Every third document is low quality."""
    texts = {n: (prose if n % 3 else junk)(n, 60 + n % 90) for n in range(num_docs)}
    labels = [(n, int(n % 3 > 0)) for n in range(num_docs)]
    return make_documents_df(spark, texts), spark.createDataFrame(
        labels, "doc_id bigint, quality int"
    )


# Covers nulls, empty and blank texts, a very long text, and duplicate texts, rows and IDs.
EDGE_CASE_ROWS = [
    (-5, prose(1, 80)),
    (1, None),
    (2, ""),
    (3, " \t\r\n\n\x0b\x0c "),
    (4, "one"),
    (5, prose(2, 60_000)),
    (6, prose(1, 80)),
    (7, prose(3, 70)),
    (7, prose(3, 70)),
    (8, "a lesser text"),
    (8, "the greater text É\x00 😀 日本語"),
    (8, None),
    (2**62, "a" * 3000),
    (None, prose(3, 70)),
    (None, None),
]

# EDGE_CASE_ROWS deduplicated by doc_id, keeping the maximum text and dropping null IDs.
EDGE_CASE_TEXTS = {
    doc_id: max(
        (text for row_id, text in EDGE_CASE_ROWS if row_id == doc_id),
        key=lambda t: t or "",
    )
    for doc_id, _ in EDGE_CASE_ROWS
    if doc_id is not None
}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
