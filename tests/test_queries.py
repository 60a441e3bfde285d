"""Tests that every query with reference SQL matches it exactly on sample, edge-case and empty tables."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from hearsay import catalog
from tests.compare import assert_results_equal, run_sql

QUERIES = catalog.queries()
QUERIES_WITH_SQL = [name for name in QUERIES if catalog.sql_for(name)]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future for each selected test case. Small queries spend most time waiting, so run them concurrently."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(os.cpu_count())
    yield {
        (c["name"], c["data"]): pool.submit(
            run_query, c["name"], request.getfixturevalue(c["data"])
        )
        for c in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, name, data):
    expected = run_sql(request.getfixturevalue(data), catalog.sql_for(name))
    assert expected.num_rows > 0 or data == "empty_dir"
    assert_results_equal(results[name, data].result(), expected)


@pytest.mark.parametrize("data", ["empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_returns_no_rows_for_empty_input(results, name, data):
    assert results[name, data].result().num_rows == 0
