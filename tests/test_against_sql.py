"""Check that queries match their reference SQL in DuckDB, where one exists."""

import pytest

from epiledger.catalog import named_queries, reference_sql
from tests.helpers import assert_same_rows, run_sql, settings

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if reference_sql(query)]
# Map DuckDB type names to Spark type names where they differ.
SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def assert_matches_sql(spark, query_name, data_dir):
    result = QUERIES[query_name](spark, data_dir)
    expected = run_sql(data_dir, reference_sql(QUERIES[query_name]))
    columns = [
        (column, str(dtype).lower()) for column, dtype, *_ in expected.description
    ]
    assert result.dtypes == [
        (column, SPARK_TYPES.get(dtype, dtype)) for column, dtype in columns
    ]
    expected_rows = expected.fetchall()
    assert expected_rows, "the input does not exercise this query"
    assert_same_rows(result, expected_rows)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_matches_sql_on_sample_data(spark, request, folder, name):
    assert_matches_sql(spark, name, request.getfixturevalue(folder))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_edge_cases_with_large_scale_config_and_non_utc_tz(
    spark, awkward_dir, as_if_huge, name
):
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
