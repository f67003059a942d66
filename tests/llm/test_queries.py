"""Test the named queries against their DuckDB reference SQL and on empty tables."""

import pytest

from pulsemart.llm import queries, queries_sql
from tests.compare import assert_results_equal, run_sql

REFERENCE_SQL = {
    queries.quality_report: queries_sql.QUALITY_REPORT,
    queries.document_shards: queries_sql.DOCUMENT_SHARDS,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
}
NATIVE_QUERIES = (
    queries.quality_report,
    queries.mixed_corpus,
    queries.benchmark_leaks,
    queries.document_shards,
)
PYTHON_UDF_QUERIES = (
    queries.page_texts,
    queries.texts_without_repeats,
    queries.stored_tokens,
    queries.near_duplicate_groups,
    queries.token_counts,
)


@pytest.mark.parametrize("tables", ["small_data", "odd_corpus"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_results_equal(
        query(spark, data_dir), run_sql(REFERENCE_SQL[query], data_dir)
    )


@pytest.mark.parametrize(
    "query", NATIVE_QUERIES + PYTHON_UDF_QUERIES, ids=lambda query: query.__name__
)
def test_empty_tables_give_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
