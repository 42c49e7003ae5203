"""Compare each job that has a SQL definition with the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lakemart.definitions import load_definition
from lakemart.reports import discover_all_reports
from tests.comparison import assert_matches_sql

REPORTS = discover_all_reports()


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""

    def compare(name, data_dir):
        assert_matches_sql(
            REPORTS[name](spark, data_dir), load_definition(name), data_dir
        )

    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, data_fixture): pool.submit(
            compare, name, request.getfixturevalue(data_fixture)
        )
        for name, data_fixture in cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_report_has_docstring():
    assert all(job.__doc__ for job in REPORTS.values())
