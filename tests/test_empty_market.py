"""Tests that queries handle empty input tables without failing, unless they require a download."""

import pytest

from quotemill.cli import QUERIES
from quotemill.errors import EmptyInputError
from tests.awkward_market import write_empty_market_data

EXPECTED_ROW_COUNTS = {"constraint_violations": 5, "init_warehouse": 3}
JOB_REQUIRING_DOWNLOAD = "ingest_wide_downloads"


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_empty_market_data(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - {JOB_REQUIRING_DOWNLOAD}))
def test_query_handles_empty_input(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == EXPECTED_ROW_COUNTS.get(
        name, 0
    )


def test_ingest_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(EmptyInputError):
        QUERIES[JOB_REQUIRING_DOWNLOAD](spark, empty_dir)
