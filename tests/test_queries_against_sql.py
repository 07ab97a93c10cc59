"""Check each query that has reference SQL against DuckDB, on sample and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_same_result, run_sql
from viewlytics.queries.registry import get_all_queries, get_reference_sql

QUERIES = {
    name: query for name, query in get_all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def folders(data_root, awkward_dir):
    return {"sample": str(data_root / "sf0.001"), "awkward": awkward_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Submit the selected queries up front and yield their futures.

    They run concurrently because a single query on small tables leaves cores idle.
    """

    def run_query(name, tables):
        return QUERIES[name](spark.newSession(), folders[tables]).toArrow()

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in selected]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(name, tables, results, folders):
    expected = run_sql(folders[tables], get_reference_sql(QUERIES[name]))
    assert_same_result(results[name, tables].result(), expected)
    assert tables == "sample" or len(expected) > 0
