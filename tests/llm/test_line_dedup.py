"""Test the edit-distance join against brute-force pairwise Levenshtein distances."""

import random
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pytest

from epiledger.llm import edit_join, line_dedup
from epiledger.llm.edit_distance import EditComparer
from epiledger.llm.line_dedup import dedup_lines, drop_repeated_lines, line_classes
from epiledger.llm.tiles import with_tiles
from epiledger.workspace import store
from tests.helpers import assert_same_rows
from tests.llm.brute_force import reference_connected_components
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose


def levenshtein(source: str, target: str) -> int:
    code_points = np.array(list(map(ord, target)))
    offsets = np.arange(len(target) + 1)
    row = offsets
    for character in source:
        costs = np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(character)))
        row = np.minimum.accumulate(np.append(row[0] + 1, costs) - offsets) + offsets
    return row[-1]


def apply_random_edits(rng: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        position = rng.choice([0, len(text), *rng.choices(range(len(text) + 1), k=6)])
        inserted, num_deleted = rng.choice([("", 1), ("a", 0), ("😀", 0), ("é", 1)])
        text = text[:position] + inserted + text[position + num_deleted :]
    return text


@pytest.mark.parametrize("edits", [0, 1, 3, 15])
def test_banded_bit_vector_distance_matches_reference(edits):
    rng, pairs = random.Random(edits), []
    for _ in range(400):
        text = "".join(rng.choices("ab\x00", k=rng.choice([0, 3, 16, 17, 50, 120])))
        pairs.append(
            sorted(
                [text, apply_random_edits(rng, text, rng.randrange(2 * edits + 3))],
                key=len,
            )
        )
    pairs = [pair for pair in pairs if len(pair[1]) - len(pair[0]) <= edits]
    comparer = EditComparer(pa.array([text for pair in pairs for text in pair]))
    shorter_indices = 2 * np.arange(len(pairs))
    expected = [levenshtein(*pair) <= edits for pair in pairs]
    assert (
        comparer.within(shorter_indices, shorter_indices + 1, edits).tolist()
        == expected
    )
    assert any(expected) and not all(expected)


@pytest.mark.parametrize(
    ("edits", "families", "block_rows"), [(3, 150, 512), (2, 4, 5)]
)
def test_line_classes_match_reference_components(
    spark, as_if_huge, edits, families, block_rows
):
    rng = random.Random(edits)
    lengths = [32, 41, 47, 64, 57, 95]
    base_lines = [prose(n, 40)[: lengths[n % 6]] for n in range(families)]
    lines = [
        apply_random_edits(rng, base_lines[n % families], rng.randint(1, 2))
        for n in range(300)
    ]
    texts = {n: "\n".join(lines[3 * n : 3 * n + 3]) for n in range(100)}
    first_occurrences = {divmod(lines.index(line), 3): line for line in lines}

    def is_near_duplicate(left: tuple, right: tuple) -> bool:
        a = first_occurrences[left]
        b = first_occurrences[right]
        if min(len(a), len(b)) < 32 or len(set(a.split()) - set(b.split())) > 2 * edits:
            return False
        return abs(len(a) - len(b)) <= edits and levenshtein(a, b) <= edits

    roots = reference_connected_components(first_occurrences, is_near_duplicate)
    assert families < len(set(roots.values())) < len(first_occurrences) - 50
    assert_same_rows(
        line_classes(make_documents_df(spark, texts), edits, block_rows=block_rows),
        [
            (line, position, roots[position])
            for position, line in first_occurrences.items()
        ],
    )


@pytest.fixture
def tiled(monkeypatch) -> list:
    """Capture the DataFrames of entries that the join assigns to tiles."""
    tiled_dfs = []
    monkeypatch.setattr(
        edit_join,
        "with_tiles",
        lambda *args: tiled_dfs.append(with_tiles(*args)) or tiled_dfs[0],
    )
    return tiled_dfs


def test_clusters_numbered_lines_without_comparing_all_pairs(spark, tiled):
    format_line = "You are reading page {} of the complete archive of notices".format
    series = [format_line(number) for number in range(3000)]
    # The first variant matches the series but sorts far from it. The rest only resemble each other.
    variants = [
        f"!{format_line(7)}!",
        *(f"Then {letter * 5}{format_line('')[10:]}" for letter in ascii_letters),
    ]
    texts = [*series, *variants, f"{variants[1]}!"]
    classes = line_classes(
        make_documents_df(spark, enumerate(texts)), block_rows=16
    ).collect()
    expected = [0] * 3001 + list(range(3001, 3053)) + [3001]
    assert [
        row.root.doc_id for row in sorted(classes, key=lambda row: row.first)
    ] == expected
    all_pairs_tile_rows = len(texts) ** 2 / 16
    assert tiled[0].count() < all_pairs_tile_rows / 10


def test_indexes_templated_lines_by_variable_segments(spark, tiled):
    rng = random.Random(8)
    template = "This page was made for a visitor and filed under the key "
    keys = ["".join(rng.choices(ascii_letters, k=26)) for _ in range(400)] + ["-" * 26]
    originals = [template + key for key in keys]
    near_duplicates = [template + apply_random_edits(rng, key, 3) for key in keys[:-1]]
    distant_lines = [
        f"{template}!{key[1:8]}!{key[9:16]}!{key[17:-1]}!" for key in keys[:100]
    ]
    # These lines have no rare segment under any segmentation.
    low_entropy_lines = [
        f"{template}{'-' * n}{letter}{'-' * (25 - n)}"
        for n in range(26)
        for letter in "xyz"
    ]
    texts = originals + near_duplicates + distant_lines + low_entropy_lines
    classes_df = line_classes(make_documents_df(spark, enumerate(texts)), block_rows=4)
    expected = dict(zip(near_duplicates, originals)) | dict.fromkeys(
        low_entropy_lines, originals[-1]
    )
    expected |= {line: line for line in originals + distant_lines}
    for line, original, neighbour in zip(distant_lines, originals, near_duplicates):
        if levenshtein(line, neighbour) <= 3:
            expected[line] = original
    assert {
        row.line: texts[row.root.doc_id] for row in classes_df.collect()
    } == expected
    all_pairs_tile_rows = len(texts) ** 2 / 4
    assert tiled[0].count() < all_pairs_tile_rows / 3


def test_keeps_first_line_per_class_and_blank_lines(spark):
    footer = "Posted on 1 March by the editors of this site"
    long_line = prose(1, 3000)
    texts = {
        1: f"Home\n\n{footer}\nHome\n\n{long_line}",
        2: f"Hone\n{footer.replace('1', '22')}\n \nOwn words\n",
        3: f"X{long_line[1:9000]}{long_line[9001:]}!\n{footer.replace('1 March', '22 May')}",
        4: "\nOwn words",
    }
    assert_same_rows(
        dedup_lines(make_documents_df(spark, texts)),
        [
            (1, f"Home\n\n{footer}\n\n{long_line}", 6, 1),
            (2, "Hone\n \nOwn words\n", 5, 1),
            (3, "", 2, 2),
            (4, "", 2, 1),
        ],
    )


def test_stored_intermediates_contain_no_text(spark, monkeypatch):
    schemas = []

    def store_spy(df, purpose):
        schemas.append(df.schema.simpleString())
        return store(df, purpose)

    for module in (line_dedup, edit_join):
        monkeypatch.setattr(module, "store", store_spy)
    texts = {
        1: f"{prose(1, 30)}\n{prose(2, 30)}",
        2: f"\n{prose(3, 30)}\n{prose(2, 30)}!",
    }
    assert_same_rows(
        dedup_lines(make_documents_df(spark, texts)),
        [(1, texts[1], 2, 0), (2, f"\n{prose(3, 30)}", 3, 1)],
    )
    assert schemas and not any("string" in schema for schema in schemas)


def test_handles_edge_case_rows(awkward_docs):
    expected = {
        n: (n, text, 0 if text is None else text.count("\n") + 1, 0)
        for n, text in EDGE_CASE_TEXTS.items()
    }
    assert_same_rows(
        dedup_lines(awkward_docs), (expected | {6: (6, "", 1, 1)}).values()
    )


def test_drops_emptied_documents_and_preserves_columns(awkward_docs):
    deduped_df = drop_repeated_lines(awkward_docs)
    assert deduped_df.columns == awkward_docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text", "row"),
        [(n, text, "theirs") for n, text in EDGE_CASE_TEXTS.items() if n != 6],
    )


def test_handles_empty_input(no_docs):
    assert dedup_lines(no_docs).collect() == []
