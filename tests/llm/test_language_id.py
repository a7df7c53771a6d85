"""Test language identification on unseen texts in synthetic languages."""

import pytest

from epiledger.llm.language_id import fit_language_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    physical_plan,
    prose,
    with_conflicting_columns,
)

NORDIC_SYLLABLES = "sk jo ald ved hus ing er en lig mor".split()
LANGUAGES = {
    "da": [*NORDIC_SYLLABLES, "æg", "øj"],
    "nb": [*NORDIC_SYLLABLES, "kk", "øy"],
    "sv": [*NORDIC_SYLLABLES, "äck", "öx"],
    "it": "zio ne la gli per ta chi sso".split(),
    "zz": list("日本語文字天気"),
}
LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    lang_codes = list(LANGUAGES) * 40
    rows = [
        (n, prose(n, 20 + n % 70, LANGUAGES[code]), code)
        for n, code in enumerate(lang_codes)
    ]
    rows += [
        rows[0],
        (900, "words", None),
        (901, None, "xx"),
        (902, "12", "xx"),
        (None, "a", "xx"),
    ]
    return fit_language_model(
        with_conflicting_columns(spark.createDataFrame(rows, LABELLED_SCHEMA))
    )


def test_fits_one_classifier_per_pair_of_related_languages(model):
    assert [(f.name, f.languages, f.pair_weights.shape[1]) for f in model.families] == [
        ("germanic", ["da", "nb", "sv"], 3),
        ("romance", ["it"], 0),
        ("zz", ["zz"], 0),
    ]


def test_distinguishes_related_languages_case_insensitively(spark, model):
    lang_codes = list(LANGUAGES) * 30
    texts = [prose(5000 + n, 40, LANGUAGES[code]) for n, code in enumerate(lang_codes)]
    predictions_df = model.predict(
        make_documents_df(spark, enumerate([*texts, *map(str.upper, texts)]))
    )
    rows = sorted(predictions_df.collect())
    assert [row.lang_pred for row in rows] == lang_codes * 2
    assert all(0.5 < row.score <= 1 for row in rows)
    assert "Exchange" not in physical_plan(predictions_df)


def test_prediction_uses_full_text(spark, model):
    text = f"{prose(1, 2000, LANGUAGES['it'])} {prose(2, 40_000, LANGUAGES['sv'])}"
    assert model.predict(make_documents_df(spark, {1: text})).first().lang_pred == "sv"


def test_handles_edge_case_rows(spark, model, awkward_docs, no_docs):
    rows = model.predict(awkward_docs).collect()
    for (doc_id, text), row in zip(EDGE_CASE_ROWS, rows, strict=True):
        assert row.doc_id == doc_id and 0 <= row.score <= 1
        assert row.lang_pred in (LANGUAGES if text and text.strip() else ["und"])
    non_alpha_df = make_documents_df(spark, enumerate(["12 + 3 = ?", "😀 ² ٣ ́"]))
    assert {row[1:3] for row in model.predict(non_alpha_df).collect()} == {("und", 0.0)}
    assert model.predict(no_docs).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([(1, "uno", "it")], "it")]
)
def test_fits_on_empty_or_single_language_data(spark, rows, expected):
    model = fit_language_model(spark.createDataFrame(rows, LABELLED_SCHEMA))
    assert (
        model.predict(make_documents_df(spark, {1: "any words"})).first().lang_pred
        == expected
    )
