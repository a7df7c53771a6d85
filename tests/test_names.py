"""Test name suggestions against a brute-force comparison of all pairs."""

import random
from itertools import product
from string import ascii_lowercase, ascii_uppercase

import pytest

from epiledger.operators.similar_names import fuzzy_match_names
from epiledger.quality import queries
from epiledger.quality.names import recovered_cases_per_million
from epiledger.study import NON_COUNTRIES
from tests.helpers import (
    assert_same_rows,
    make_register_df,
    make_report,
    make_reports_df,
    run_sql,
    make_series,
)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(prev[j] + (left_char != right_char), prev[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def reference_nearest_name(text: str, candidates: dict[str, str]) -> tuple:
    matches = [
        (distance, name)
        for name, other in candidates.items()
        if abs(len(text) - len(other)) <= 2
        and (distance := edit_distance(text, other)) <= 2
    ]
    return min(matches, default=(None, None))[::-1]


def add_typos(text: str, alphabet: str, rng: random.Random) -> str:
    for _ in range(rng.randrange(4)):
        index = rng.randrange(len(text) + 1)
        new_char = rng.choice(["", rng.choice(alphabet)])
        text = (
            text[:index]
            + new_char
            + text[index + (rng.randrange(2) if new_char else 1) :]
        )
    return text


@pytest.mark.parametrize("seed", [1, 3, 1000])
def test_fuzzy_match_agrees_with_brute_force_on_similar_names(spark, seed):
    rng = random.Random(seed)
    alphabet = "abé\U0001d538"
    stems = [
        "".join(rng.choices(alphabet, k=length)) for length in [*range(30), 61, 90]
    ]
    texts = [add_typos(stem, alphabet, rng) for stem in stems * 3]
    texts += [f"the numbered district {number}" for number in range(120)]
    candidates = {f"name {rng.random()}": text for text in texts}
    search_texts = {add_typos(text, alphabet + "7", rng) for text in texts[:150] * 4}

    matches_df = fuzzy_match_names(
        spark.createDataFrame([(text,) for text in search_texts], "text string"),
        spark.createDataFrame(list(candidates.items()), "name string, text string"),
    )
    expected = [
        (text, *reference_nearest_name(text, candidates)) for text in search_texts
    ]
    assert {distance for _, _, distance in expected} == {0, 1, 2, None}
    assert_same_rows(matches_df, expected)


def test_fuzzy_match_handles_all_short_string_pairs_in_isolation(spark):
    words = [word for length in range(6) for word in product((0, 1), repeat=length)]
    pairs = []
    for index, pair in enumerate(product(words, repeat=2)):
        # Give each pair its own alphabet and three padding characters to avoid cross-pair matches.
        letters = [chr(0x20000 + 3 * index + letter) for letter in range(3)]
        padded = (
            "".join(letters[letter] for letter in (*word, 2, 2, 2)) for word in pair
        )
        pairs.append(tuple(text[::-1] if index % 2 else text for text in padded))

    pairs_df = spark.createDataFrame(pairs, "text string, name string")
    actual = fuzzy_match_names(
        pairs_df.select("text"), pairs_df.selectExpr("name", "name AS text")
    )
    expected = [(text, name, edit_distance(text, name)) for text, name in pairs]
    assert_same_rows(
        actual, [row if row[2] <= 2 else (row[0], None, None) for row in expected]
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_unmatched_name_suggestions_agree_with_brute_force(
    spark, request, as_if_huge, folder
):
    data_dir = request.getfixturevalue(folder)
    char_map = str.maketrans(ascii_uppercase + "_", ascii_lowercase + " ")

    def load_normalized_names(table: str) -> dict[str, str]:
        rows = run_sql(data_dir, f"SELECT DISTINCT location FROM {table}").fetchall()
        return {
            name: name.translate(char_map).strip(" ")
            for (name,) in rows
            if name is not None
        }

    candidates = load_normalized_names("populations")
    expected = [
        (name, *reference_nearest_name(text, candidates))
        for name, text in load_normalized_names("daily_reports").items()
        if name not in candidates and name not in NON_COUNTRIES
    ]
    assert any(suggestion for _, suggestion, _ in expected)
    assert_same_rows(queries.unmatched_name_suggestions(spark, data_dir), expected)


def test_recovers_cases_from_misspelled_names(spark):
    cases = {
        "Ilmavesh": 10,
        "ilmavesh ": 3,
        "Ilmavsh": -1,
        "North_Tharn": 4,
        "Elsewhere": 9,
    }
    reports = make_reports_df(
        spark, [make_report(1, *row) for row in (*cases.items(), ("World", 25))]
    )
    populations = make_register_df(
        spark, [(name, "North", 2e6) for name in ("Ilmavesh", "North Tharn", "Wold")]
    )
    assert_same_rows(
        recovered_cases_per_million(reports, populations),
        [("Ilmavesh", 12, 2, 6.0, None), ("North Tharn", 4, 4, 2.0, None)],
    )


def test_similar_name_with_independent_series_is_not_merged(spark):
    small_series = make_series("Felmora", [1] * 90)
    independent_series = make_series("Zelzora", [30] * 60)
    large_series = make_series("Ostmark", [2] * 90) * 25
    typo_series = make_series("Ostmrak", [2] * 90)
    rows = (
        small_series
        + independent_series
        + make_series("Felmroa", [1] * 5)
        + large_series
        + typo_series
    )
    populations = make_register_df(
        spark, [("Felmora", "North", 1e6), ("Ostmark", "North", 1e6)]
    )
    assert_same_rows(
        recovered_cases_per_million(make_reports_df(spark, rows), populations),
        [
            ("Felmora", 95, 5, 95.0, None),
            ("Zelzora", 1800, 0, None, "Felmora"),
            ("Ostmark", 4680, 180, 4680.0, None),
        ],
    )
