"""Check that each query with a SQL definition returns the same rows as that SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from quotemill.cli import QUERIES
from quotemill.queries.sql import list_sql_queries, load_sql_definition
from tests.awkward_market import write_market_data
from tests.comparing import assert_matches_sql


@pytest.fixture(scope="module")
def markets(data_dir, tmp_path_factory):
    return {
        "ordinary": data_dir,
        "awkward": write_market_data(tmp_path_factory.mktemp("awkward")),
    }


@pytest.fixture(scope="module")
def results(request, spark, markets):
    """Run the selected queries concurrently, since each uses only one or two cores."""

    def run_query(market, name):
        query = QUERIES[name]
        use_batches = (
            market == "awkward" and "deliveries" in inspect.signature(query).parameters
        )
        return query(
            spark, markets[market], **({"deliveries": 3} if use_batches else {})
        ).toArrow()

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            test: pool.submit(run_query, **test.callspec.params)
            for test in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("market", ["ordinary", "awkward"])
@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_sql_definition(request, results, markets, market, name):
    assert_matches_sql(
        results[request.node].result(), load_sql_definition(name), markets[market]
    )
