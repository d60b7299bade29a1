from concurrent.futures import ThreadPoolExecutor

import pytest

from docferry.queries.catalog import all_queries, expected_sql
from docferry.workspace import scratch_scope
from tests.helpers import CLUSTER_SETTINGS, assert_same_rows, run_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if expected_sql(query)
}


@pytest.fixture(scope="module", params=["sf0.01", "awkward", "empty"])
def comparisons(request, spark, datasets):
    """Run the selected comparisons on one dataset concurrently, since each is small."""
    dataset_name = request.param
    session = spark.newSession()
    if dataset_name == "awkward":
        for key, value in CLUSTER_SETTINGS.items():
            session.conf.set(key, value)

    def assert_matches_sql(query):
        expected = run_sql(expected_sql(query), datasets[dataset_name])
        assert expected.num_rows > 0 or dataset_name == "empty"
        with scratch_scope(session):
            assert_same_rows(query(session, datasets[dataset_name]), expected)

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    query_names = [
        params["name"] for params in selected if params["comparisons"] == dataset_name
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(assert_matches_sql, QUERIES_WITH_SQL[name])
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
