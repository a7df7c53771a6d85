"""Text quality metrics computed using only Spark's built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiledger.llm.documents import WORD, sanitised_text
from epiledger.llm.expressions import let, total

SYMBOLS = "#*$%&|<>"
_WINDOW_WORDS = 3
_POSITION_BITS = 32


def text_statistics(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each row's `passthrough_cols` and counts over its full `text` (all 0 for null text).

    - `n_words`, `n_distinct_words`, and `word_chars`, the number of code points in words;
    - `n_symbols`, `n_capitals`, and `n_non_letters`, which excludes whitespace;
    - `n_lines`, the lines containing a word, and `n_dup_lines`, those duplicating an earlier one;
    - `n_repeat_words`, the words covered by word trigrams that occur more than once.
    """
    text = F.col("text")

    def length_without(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, ""))

    def build_stats(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": length_without(f"[^{SYMBOLS}]+"),
            "n_capitals": length_without(r"\P{Lu}+"),
            "n_non_letters": length_without(r"[\p{L}\s\p{M}]+"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > _WINDOW_WORDS, _repeated_words(words)
            ),
        }
        return F.struct(
            *(
                F.coalesce(n.cast("bigint"), F.lit(0)).alias(name)
                for name, n in metrics.items()
            )
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD), 0)
    lines_with_words = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    stats = let(
        all_words,
        lambda words: let(lines_with_words, lambda lines: build_stats(words, lines)),
    )
    # Use a generator so the counts are computed once, even if downstream filters reference them.
    return docs.select(*passthrough_cols, sanitised_text()).select(
        *passthrough_cols, F.inline(F.array(stats))
    )


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are sorted by hash first, which is cheap. Only those with equal hashes are then sorted
    by their text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), _POSITION_BITS) + start

    def resolve_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        def count_until_next(start: Column, index: Column) -> Column:
            return F.least(F.get(starts, index + 1) - start, F.lit(_WINDOW_WORDS))

        return total(F.transform(starts, count_until_next))

    entries = F.transform(
        F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS), pack_hash_and_start
    )
    candidates = _entries_with_duplicate_keys(
        entries, lambda entry: F.shiftright(entry, _POSITION_BITS)
    )
    repeated = _entries_with_duplicate_keys(
        F.transform(candidates, resolve_ngram), lambda entry: entry["window"]
    )
    return let(F.sort_array(repeated["start"]), count_covered_words)


def _entries_with_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key is not unique. Entries must sort primarily by that key."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, index: (key(entry) == key(F.get(sorted_entries, index - 1)))
            | (key(entry) == key(F.get(sorted_entries, index + 1))),
        )

    return let(F.sort_array(entries), keep_adjacent_duplicates)
