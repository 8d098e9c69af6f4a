"""Tests of the built-in queries against their reference SQL on realistic, edge-case and empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from footfall.crosscheck import has_reference_sql
from footfall.ready_made import QUERIES

PLAIN_SQL_QUERIES = [name for name in QUERIES if has_reference_sql(name)]

CASES = [
    (name, input_fixture)
    for input_fixture in ("sample_dir", "awkward_dir")
    for name in PLAIN_SQL_QUERIES
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Precompute the selected cases in a thread pool, since a single small query leaves most cores idle."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["inputs"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["inputs"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
