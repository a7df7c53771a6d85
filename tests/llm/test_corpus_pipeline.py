"""Test that each pipeline stage removes only the bad data injected for it."""

import pytest

import corpus_pipeline
from epiledger.llm.documents import BENCHMARK, DOCUMENTS, LABELS
from tests.awkward_tables import write_table
from tests.helpers import assert_same_rows
from tests.llm.brute_force import reference_packing, validate_sequences
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    junk,
    prose,
    with_conflicting_columns,
)

ITEM, FOOTER = prose(500, 20), prose(501, 12)
CLEAN_DOCS = {n: prose(n, 150) for n in range(90) if n % 3} | {
    100: f"{prose(100, 150)}\n{FOOTER}"
}
INJECTED_DOCS = {
    101: f"{prose(101, 150)}\n{FOOTER}!",
    102: CLEAN_DOCS[1],
    103: CLEAN_DOCS[2].replace(" ", "\n", 20).replace("\n", " ", 19),
    104: f"{prose(104, 150)} {ITEM} {prose(105, 50)}",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | INJECTED_DOCS | {n: junk(n, 150) for n in range(0, 90, 3)}
    write_table(
        corpus_dir,
        DOCUMENTS,
        [(n, text, "en", "web", len(text)) for n, text in texts.items()],
    )
    write_table(corpus_dir, LABELS, [(n, int(n % 3 > 0), 0) for n in range(80)])
    write_table(corpus_dir, BENCHMARK, [(1, ITEM)])
    return str(corpus_dir)


def test_only_clean_text_is_packed(spark, data_dir):
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert_same_rows(
        [row[:6] for row in rows],
        reference_packing(CLEAN_DOCS | {101: prose(101, 150)}, 2048),
    )
    assert len(validate_sequences(rows, 2048)) < len(rows) / 2


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["awkward", "empty"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_cases_and_empty_input(
    spark, data_dir, name, stage, rows
):
    docs_df = spark.createDataFrame(
        [(*row, None, None, None) for row in rows], DOCUMENTS.schema
    )
    result_df = stage(spark, with_conflicting_columns(docs_df.coalesce(2)), data_dir)
    ids = [row.doc_id for row in result_df.collect()]
    if stage is corpus_pipeline.pack_into_sequences:
        assert set(ids) == (EDGE_CASE_TEXTS.keys() if rows else set())
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert len(ids) == len(set(ids)) and set(ids) <= EDGE_CASE_TEXTS.keys()
        assert {-5, 1, 5, 7} <= set(ids) if rows else not ids
