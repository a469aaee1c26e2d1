"""Test each catalog query on empty tables and against its reference SQL, if it has any."""

import re
import sys
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from quotemill.queries.catalog import get_all_queries
from tests.support import assert_matches_sql, executed_plan, collect_rows

QUERIES = get_all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


def run_selected_queries(
    request, spark, get_data_dir: Callable[[str], str]
) -> dict[str, Future]:
    """Run each query whose test uses the requesting fixture and return (rows, plan) futures by query name.

    Queries run concurrently because each one barely uses a full core on small tables.
    """

    def run_query(name: str):
        result_df = QUERIES[name](spark, get_data_dir(name))
        return result_df.toArrow(), executed_plan(result_df)

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in (test.callspec.params["name"] for test in tests)
        }


@pytest.fixture(scope="module")
def sample_runs(request, spark, sample_dir):
    return run_selected_queries(request, spark, lambda _: sample_dir)


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_dir):
    return run_selected_queries(request, spark, lambda _: empty_dir)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_on_sample_tables(sample_runs, sample_dir, name):
    rows, plan = sample_runs[name].result()
    assert_matches_sql(rows, SQL_STATEMENTS[name], sample_dir)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_on_empty_tables(empty_runs, name):
    rows, _ = empty_runs[name].result()
    assert collect_rows(rows) == []
