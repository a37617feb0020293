"""Tests that compare built-in queries with their reference SQL on sample, edge-case and empty tables."""

import pytest

from clicktide.plans import all_queries, get_reference_sql
from tests.support import to_multiset, run_duckdb, run_ahead

QUERIES = all_queries()
EXACT_QUERY_NAMES = [
    name for name, query in QUERIES.items() if get_reference_sql(query)
]
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


@pytest.fixture(scope="module")
def archives(sample_archive, awkward_archive, empty_archive):
    return {
        "sample": sample_archive,
        "awkward": awkward_archive,
        "empty": empty_archive,
    }


@pytest.fixture(scope="module")
def answers(request, spark, archives):
    def run_query(name, data):
        result_df = QUERIES[name](spark.newSession(), archives[data])
        return result_df.dtypes, result_df.collect()

    with run_ahead(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(name, data, answers, archives, request):
    dtypes, rows = answers[request.node.name].result()
    expected = run_duckdb(archives[data], get_reference_sql(QUERIES[name]))
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert dtypes == list(zip(expected.columns, expected_types))
    assert to_multiset(rows) == to_multiset(expected.fetchall())
    assert rows or data == "empty"


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(EXACT_QUERY_NAMES)))
@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_query_without_reference_sql_handles_edge_cases(name, data, answers, request):
    _, rows = answers[request.node.name].result()
    assert bool(rows) == (data == "awkward")
    assert all(value == value for row in rows for value in row), "a value is NaN"
